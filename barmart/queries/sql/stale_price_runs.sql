SELECT ticker, min(trade_date) AS run_start, max(trade_date) AS run_end, count(*) AS bar_count,
       close, count(*) FILTER (volume > 0) AS traded_bars
FROM (
    SELECT *, bar_no - row_number() OVER (PARTITION BY ticker, close ORDER BY bar_no) AS run
    FROM bars)
GROUP BY ticker, close, run
HAVING count(*) >= 5
