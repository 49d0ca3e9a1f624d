SELECT ticker, trade_date, open, high, low, close, volume FROM fact
