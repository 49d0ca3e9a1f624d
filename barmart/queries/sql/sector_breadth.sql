SELECT sector, trade_date, count(*) AS ticker_count,
       count(*) FILTER (daily_return > 0) AS advancers,
       count(*) FILTER (daily_return < 0) AS decliners,
       avg(daily_return) AS mean_return, median(daily_return) AS median_return,
       count(*) FILTER (close > 1.000000001 * sma_50) AS above_sma_50
FROM bars
WHERE abs(daily_return) <= 0.5
GROUP BY ALL
