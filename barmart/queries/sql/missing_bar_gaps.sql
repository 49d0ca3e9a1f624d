WITH days AS (
    SELECT ticker, trade_date, close IS NULL AS is_missing,
           count(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS covered_so_far,
           count(close) OVER (PARTITION BY ticker) AS covered
    FROM (SELECT DISTINCT ticker FROM versions) CROSS JOIN weekdays
    LEFT JOIN bars USING (ticker, trade_date)
    WHERE trade_date <= (SELECT max(trade_date) FROM versions WHERE isodow(trade_date) <= 5)
)
SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missing_days,
       covered_so_far = covered AS is_open
FROM days
WHERE is_missing AND covered_so_far > 0
GROUP BY ticker, covered_so_far, covered
