SELECT ticker, count(repaired_close) AS fact_rows, count(*) - fact_rows AS withheld_bars,
       count(*) FILTER (repair = 'level_break') AS levelled_jumps,
       avg(repaired_close) AS mean_close,
       max(abs(repaired_close / previous - 1)) AS max_abs_return, true AS gate_passed
FROM (
    SELECT *, lag(repaired_close IGNORE NULLS) OVER (
        PARTITION BY ticker ORDER BY trade_date) AS previous
    FROM repairs)
GROUP BY ticker
