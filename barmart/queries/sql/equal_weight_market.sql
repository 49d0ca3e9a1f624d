SELECT trade_date, count(*) AS ticker_count,
       (SELECT count(DISTINCT ticker) FROM sane) - count(*) AS missing_tickers,
       avg(daily_return) AS market_return, stddev_samp(daily_return) AS dispersion,
       100 * product(1 + avg(daily_return)) OVER (ORDER BY trade_date) AS index_level
FROM sane
GROUP BY trade_date
