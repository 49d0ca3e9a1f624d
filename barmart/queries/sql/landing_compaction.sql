SELECT date_trunc('month', day)::DATE AS month_start, sum(landed_rows)::BIGINT AS rows_before,
       count(*) AS rows_after, count(*) FILTER (valid_rows = 0) AS invalid_kept,
       count(DISTINCT ticker) AS ticker_count
FROM (
    SELECT ticker, date::DATE AS day, count(*) AS landed_rows,
           count(*) FILTER (isfinite(close) AND close > 0) AS valid_rows
    FROM raw_prices
    GROUP BY ALL)
GROUP BY ALL
