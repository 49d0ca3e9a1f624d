WITH tested AS (
    SELECT ticker, trade_date, list_sort(list(daily_return) OVER earlier)[3] AS loss_limit,
           loss_limit - daily_return AS excess
    FROM sane
    WINDOW earlier AS (
        PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 250
)
SELECT ticker, year(trade_date)::INT AS trade_year, count(*) AS tested_days,
       count(*) FILTER (excess > 0) AS breaches,
       count(*) FILTER (excess > 0 AND previous > 0) AS repeat_breaches,
       avg(loss_limit) AS mean_limit, max(excess) FILTER (excess > 0) AS worst_excess
FROM (SELECT *, lag(excess) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous FROM tested)
GROUP BY ALL
