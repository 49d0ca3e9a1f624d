SELECT security_id, ticker, security_name, sector FROM run_securities WHERE source = 'raw_prices'
