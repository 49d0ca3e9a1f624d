-- What the estimates and models start from.
SELECT source, ticker, sector, trade_date, daily_return
FROM all_bars
WHERE source IN ('raw_prices', 'full_extract') AND daily_return IS NOT NULL
