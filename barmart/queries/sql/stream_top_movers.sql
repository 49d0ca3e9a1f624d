SELECT row_number() OVER (ORDER BY abs(daily_return) DESC, ticker)::INT AS mover_rank,
       ticker, sector, trade_date, close, daily_return
FROM bars
WHERE bar_no > 1 AND trade_date = (SELECT max(trade_date) FROM versions)
QUALIFY mover_rank <= 20
