SELECT check_name, offending = 0 AS passed, offending
FROM (
    SELECT count(*) - count(close) AS no_null_close,
           count(*) FILTER (close <= 0) AS positive_close,
           count(DISTINCT (ticker, trade_date)) FILTER (seniority > 1) AS no_duplicate_grain,
           count(*) FILTER (abs(daily_return) > 0.5) AS returns_in_sane_range,
           (SELECT count(DISTINCT ticker) FROM versions) - count(DISTINCT ticker)
               AS every_security_has_rows
    FROM fact)
UNPIVOT (offending FOR check_name IN (COLUMNS(*)))
