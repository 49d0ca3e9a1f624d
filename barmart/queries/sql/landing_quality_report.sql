SELECT check_name, offending = 0 AS passed, offending
FROM (
    SELECT count(*) FILTER (close IS NULL OR isnan(close)) AS no_null_close,
           count(*) FILTER (close <= 0) AS positive_close,
           count(DISTINCT (upper(ticker), date::DATE)) FILTER (copies > 1) AS no_duplicate_grain,
           (SELECT count(*) FILTER (abs(daily_return) > 0.5) FROM bars) AS returns_in_sane_range,
           (SELECT count(*) FROM security_master
            WHERE ticker NOT IN (SELECT upper(ticker) FROM raw_prices)) AS every_security_has_rows
    FROM (
        SELECT *, count(*) OVER (PARTITION BY upper(ticker), date::DATE) AS copies FROM raw_prices))
UNPIVOT (offending FOR check_name IN (COLUMNS(*)))
