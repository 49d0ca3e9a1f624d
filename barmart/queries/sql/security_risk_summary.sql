WITH grown AS (
    SELECT *, product(1 + daily_return) OVER (PARTITION BY ticker ORDER BY trade_date) AS wealth
    FROM sane
),
peaks AS (
    SELECT *, greatest(max(wealth) OVER (PARTITION BY ticker ORDER BY trade_date), 1) AS peak
    FROM grown
)
SELECT ticker, count(*) AS return_count, 252 * avg(daily_return) AS ann_return,
       sqrt(252) * stddev_samp(daily_return) AS ann_vol, ann_return / nullif(ann_vol, 0) AS sharpe,
       list(daily_return ORDER BY daily_return)[(count(*) + 19) // 20] AS tail_return,
       max(1 - wealth / peak) AS max_drawdown
FROM peaks
GROUP BY ticker
HAVING count(*) >= 2
