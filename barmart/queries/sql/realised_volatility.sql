-- The observed columns of volatility_forecast.
SELECT ticker, trade_date, trailing_vol,
       lead(trailing_vol, 20) OVER (PARTITION BY ticker ORDER BY trade_date) AS actual_vol
FROM (
    SELECT *, stddev(daily_return) OVER recent * sqrt(252) AS trailing_vol
    FROM sane
    WINDOW recent AS (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING)
    QUALIFY count(*) OVER recent = 20)
WHERE trade_date >= DATE '2025-01-01'
