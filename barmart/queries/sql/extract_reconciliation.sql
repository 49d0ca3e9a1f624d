WITH fresh AS (SELECT * FROM all_bars WHERE source = 'full_extract')
SELECT ticker,
       count(*) FILTER (s.close = f.close) AS equal_days,
       count(*) FILTER (s.close <> f.close) AS differing_days,
       count(*) FILTER (f.close IS NULL) AS only_stored,
       count(*) FILTER (s.close IS NULL) AS only_fresh,
       max(abs(s.close / f.close - 1)) AS max_gap
FROM bars s FULL JOIN fresh f USING (ticker, trade_date)
WHERE trade_date BETWEEN (SELECT min(trade_date) FROM fresh) AND (SELECT max(trade_date) FROM fresh)
GROUP BY ALL
