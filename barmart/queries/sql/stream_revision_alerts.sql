SELECT ticker, trade_date, n.close AS new_close, b.close AS stored_close,
       n.close / b.close - 1 AS revision, min(n.ingested_at) AS first_seen_at
FROM all_versions n JOIN bars b USING (ticker, trade_date)
WHERE n.source = 'nightly_extracts' AND b.ingested_at < n.ingested_at
  AND abs(n.close / b.close - 1) > 0.005
GROUP BY ALL
