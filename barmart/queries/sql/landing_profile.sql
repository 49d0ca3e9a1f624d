SELECT ticker, count(*) AS row_count, count(DISTINCT date::DATE) AS day_count,
       count(*) FILTER ((isfinite(close) AND close > 0) IS NOT TRUE) AS invalid_rows,
       max(date) AS high_mark, max(ingested_at) AS last_ingested_at,
       count(*) / (SELECT count(*) FROM raw_prices) AS row_share
FROM raw_prices
GROUP BY ticker
