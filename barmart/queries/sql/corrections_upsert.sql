SELECT ticker, trade_date, n.close, n.volume, n.ingested_at,
       CASE WHEN o.close IS NULL THEN 'inserted'
            WHEN n.ingested_at = o.ingested_at AND n.close = o.close
                 AND n.volume IS NOT DISTINCT FROM o.volume THEN 'kept'
            ELSE 'updated' END AS outcome
FROM all_bars n LEFT JOIN bars o USING (ticker, trade_date)
WHERE n.source = 'raw_and_nightly'
