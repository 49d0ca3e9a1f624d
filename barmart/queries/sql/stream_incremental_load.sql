WITH marks AS (
    SELECT ticker, ingested_at,
           max(max(date)) OVER (
               PARTITION BY ticker ORDER BY ingested_at
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM raw_prices
    GROUP BY ticker, ingested_at
)
SELECT ticker, count(*) FILTER ((date <= mark) IS NOT TRUE) AS admitted_rows,
       count(*) FILTER (date <= mark) AS dropped_rows, max(date) AS high_mark
FROM raw_prices JOIN marks USING (ticker, ingested_at)
GROUP BY ticker
