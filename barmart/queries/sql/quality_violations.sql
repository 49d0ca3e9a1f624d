SELECT check_name, ticker, trade_date, count(*) AS offending_rows,
       min(close) AS min_close, max(close) AS max_close
FROM (
    SELECT 'returns_in_sane_range' AS check_name, * FROM fact WHERE abs(daily_return) > 0.5
    UNION ALL
    SELECT 'no_duplicate_grain', * FROM fact
    QUALIFY count(*) OVER (PARTITION BY ticker, trade_date) > 1)
GROUP BY ALL
