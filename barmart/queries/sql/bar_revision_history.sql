WITH pulls AS (
    SELECT * FROM versions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ticker, trade_date, ingested_at ORDER BY close DESC, volume DESC)
),
changed AS (
    SELECT * FROM pulls
    WINDOW by_pull AS (PARTITION BY ticker, trade_date ORDER BY ingested_at)
    QUALIFY close IS DISTINCT FROM lag(close) OVER by_pull
         OR volume IS DISTINCT FROM lag(volume) OVER by_pull
)
SELECT ticker, trade_date, row_number() OVER in_time AS version_no, close, volume,
       ingested_at AS known_from, lead(ingested_at) OVER in_time AS known_to
FROM changed
WINDOW in_time AS (PARTITION BY ticker, trade_date ORDER BY ingested_at)
