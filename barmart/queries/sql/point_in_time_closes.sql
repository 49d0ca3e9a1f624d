WITH asked AS (
    SELECT request_id, requested_at, upper(unnest(tickers)) AS ticker FROM run_requests
    UNION
    SELECT request_id, requested_at, ticker
    FROM run_requests, (SELECT DISTINCT ticker FROM versions)
    WHERE coalesce(len(tickers), 0) = 0
),
known AS (
    SELECT request_id, a.ticker, trade_date, close AS known_close
    FROM asked a LEFT JOIN versions v ON v.ticker = a.ticker AND ingested_at <= requested_at
    WHERE a.ticker IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY request_id, a.ticker ORDER BY trade_date DESC, ingested_at DESC, close DESC)
)
SELECT known.*, close AS final_close FROM known LEFT JOIN bars USING (ticker, trade_date)
