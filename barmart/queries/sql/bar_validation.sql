SELECT date_trunc('month', date)::DATE AS month_start,
       CASE WHEN isfinite(close) IS NOT TRUE THEN 'missing_close'
            WHEN close <= 0 THEN 'nonpositive_close'
            WHEN ticker = '' OR ticker LIKE ' %' OR ticker LIKE '% ' THEN 'bad_ticker'
            WHEN isodow(date) > 5 THEN 'weekend'
            WHEN len([p FOR p IN [open, high, low] IF isfinite(p) AND p > 0]) < 3 THEN 'bad_price'
            WHEN low > open OR low > close OR high < open OR high < close THEN 'bad_range'
            WHEN volume IS NULL OR volume < 0 THEN 'bad_volume'
            ELSE 'ok' END AS verdict,
       count(*) AS row_count, count(DISTINCT ticker) AS ticker_count
FROM raw_prices
GROUP BY month_start, verdict
