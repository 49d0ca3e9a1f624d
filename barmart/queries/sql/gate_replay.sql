WITH load_days AS (
    SELECT DISTINCT DATE '1970-01-01' + floor(epoch(ingested_at) / 86400)::INT AS ingest_date
    FROM raw_prices
),
known AS (
    SELECT ingest_date, ticker, spelling, trade_date, max((ingested_at, close))[2] AS close
    FROM load_days JOIN versions ON epoch(ingested_at) < epoch(ingest_date + 1)
    GROUP BY ALL
),
judged AS (
    SELECT ingest_date, ticker,
           row_number() OVER (PARTITION BY ingest_date, ticker, trade_date) = 2 AS repeats,
           abs(close / lag(close) OVER (
               PARTITION BY ingest_date, ticker ORDER BY trade_date, close) - 1) > 0.5 AS wild
    FROM known
)
SELECT ingest_date, count(ticker) AS fact_rows, count(*) FILTER (repeats) AS duplicate_days,
       count(*) FILTER (wild) AS wild_returns,
       count(DISTINCT ticker) FILTER (repeats OR wild) AS offending_tickers,
       offending_tickers = 0 AS gate_passed
FROM load_days LEFT JOIN judged USING (ingest_date)
GROUP BY ingest_date
