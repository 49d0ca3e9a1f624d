WITH sent AS MATERIALIZED (
    SELECT upper(ticker) AS ticker, date, close, ingested_at,
           floor(epoch(ingested_at) / 86400) AS batch
    FROM feed_bars
),
appended AS MATERIALIZED (
    SELECT * FROM sent s
    WHERE NOT EXISTS (
        SELECT 1 FROM sent e WHERE e.ticker = s.ticker AND e.batch < s.batch AND e.date >= s.date)
),
staged AS MATERIALIZED (
    SELECT ticker, date, max((ingested_at, close))[2] AS latest_close,
           latest_close / lag(latest_close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS move
    FROM appended
    WHERE isfinite(close) AND close > 0
    GROUP BY ticker, date
),
calls AS (
    SELECT upper(ticker) AS ticker, fetched_at, response_id, bar_count IS NULL AS failed
    FROM feed_responses LEFT JOIN good_answers USING (response_id)
)
SELECT ticker,
       CASE WHEN bool_and(failed) THEN 'unserved'
            WHEN last(failed ORDER BY fetched_at, response_id) THEN 'failing'
            WHEN bool_or(failed) THEN 'recovered'
            ELSE 'clean' END AS feed_state,
       count(*) FILTER (failed) AS failed_calls,
       (SELECT count(*) FROM appended a WHERE a.ticker = c.ticker) AS landed_rows,
       (SELECT count(*) FROM staged s WHERE s.ticker = c.ticker) AS fact_rows,
       (SELECT max_by(latest_close, date) FROM staged s WHERE s.ticker = c.ticker) AS last_close,
       NOT EXISTS (SELECT 1 FROM staged WHERE abs(move) > 0.5) AS gate_passed
FROM calls c
GROUP BY ticker
