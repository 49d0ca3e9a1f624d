SELECT ticker, trade_date, close, volume, ingested_at FROM bars
