SELECT ticker, trade_date, if(sma_20 > sma_50, 'up', 'down') AS direction, close, sma_20, sma_50
FROM bars
WHERE bar_no >= 50 AND abs(sma_20 / sma_50 - 1) > 1e-9
QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY trade_date)
