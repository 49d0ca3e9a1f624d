SELECT security_id, ticker, security_name,
       (SELECT count(*) FROM raw_prices r WHERE upper(r.ticker) = s.ticker) AS landed_rows,
       fact_rows, first_date, last_date
FROM run_securities s
WHERE source = 'raw_prices'
