SELECT ingest_date, count(*) AS row_count,
       count(*) FILTER (close IS NULL OR isnan(close)) AS null_closes,
       count(*) FILTER (close <= 0) AS nonpositive_closes,
       count(*) FILTER (date::DATE < ingest_date) AS late_rows,
       count(*) - count(DISTINCT (upper(ticker), date::DATE)) AS extra_versions,
       null_closes + nonpositive_closes = 0 AS passed
FROM (SELECT *, make_timestamp(epoch_us(ingested_at))::DATE AS ingest_date FROM raw_prices)
GROUP BY ingest_date
