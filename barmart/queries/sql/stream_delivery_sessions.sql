WITH pauses AS (
    SELECT ticker, ingested_at,
           epoch_us(ingested_at)
               - lag(epoch_us(ingested_at)) OVER (PARTITION BY ticker ORDER BY ingested_at) AS pause
    FROM versions
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 120 * 3600e6)
                  OVER (PARTITION BY ticker ORDER BY ingested_at) AS session_no
    FROM pauses
)
SELECT ticker, min(ingested_at) AS first_at, max(ingested_at) AS last_at, count(*) AS row_count,
       (SELECT epoch_us(max(ingested_at)) FROM versions) - epoch_us(last_at) > 120 * 3600e6
           AS is_over
FROM numbered
GROUP BY ticker, session_no
