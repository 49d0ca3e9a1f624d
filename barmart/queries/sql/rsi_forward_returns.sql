SELECT sector,
       CASE WHEN rsi_14 < 30 THEN 'oversold' WHEN rsi_14 > 70 THEN 'overbought'
            ELSE 'neutral' END AS zone,
       count(*) AS bar_count, avg(ahead) AS mean_forward, avg((ahead > 0)::INT) AS up_share
FROM (
    SELECT *, lead(close, 5) OVER (PARTITION BY ticker ORDER BY trade_date) / close - 1 AS ahead
    FROM bars)
WHERE bar_no > 14 AND losses > 0 AND abs(ahead) <= 0.5
GROUP BY ALL
