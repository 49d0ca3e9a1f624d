SELECT ticker, sector, trade_date, round(100 * daily_return, 2) AS pct_change,
       round(close, 2) AS close, round(rsi_14, 1) AS rsi_14
FROM fact
QUALIFY rank() OVER (ORDER BY trade_date DESC) = 1
