WITH incoming AS (
    SELECT upper(ticker) AS ticker, date::DATE AS trade_date, ingested_at, close, admitted
    FROM nightly_decisions
    WHERE isfinite(close) AND close > 0
),
stored AS (
    SELECT * FROM (
        SELECT ticker, trade_date, ingested_at, close FROM versions
        UNION ALL SELECT ticker, trade_date, ingested_at, close FROM incoming WHERE admitted)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ticker, trade_date ORDER BY ingested_at DESC, close DESC)
)
SELECT DISTINCT ticker, trade_date, i.ingested_at, i.close, s.close AS stored_close,
       if(s.close IS NULL, 'lost_bar', 'lost_correction') AS kind
FROM incoming i LEFT JOIN stored s USING (ticker, trade_date)
WHERE NOT admitted AND (s.close IS NULL OR (s.ingested_at < i.ingested_at AND s.close <> i.close))
