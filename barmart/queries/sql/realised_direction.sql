-- The observed columns of next_day_direction.
SELECT ticker, trade_date,
       lead(close) OVER (PARTITION BY ticker ORDER BY trade_date) > close AS went_up
FROM bars
WHERE trade_date >= DATE '2025-01-01' AND daily_return IS NOT NULL
