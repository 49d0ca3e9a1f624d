SELECT trade_date, sector,
       row_number() OVER (
           PARTITION BY trade_date, sector ORDER BY abs(daily_return) DESC, ticker
       )::INT AS mover_rank,
       ticker, close, daily_return
FROM bars
WHERE daily_return IS NOT NULL
QUALIFY mover_rank <= 5
