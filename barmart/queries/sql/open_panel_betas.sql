WITH lines AS (
    SELECT ticker, regr_slope(daily_return, market) AS beta,
           regr_intercept(daily_return, market) AS alpha_daily,
           if(min(daily_return) < max(daily_return), corr(daily_return, market) ** 2, NULL)
               AS r_squared
    FROM sane
    GROUP BY ticker
    HAVING count(*) >= 20 AND min(market) < max(market)
)
SELECT ticker, count(*) AS return_count, beta, alpha_daily, r_squared,
       sqrt(sum((daily_return - alpha_daily - beta * market) ** 2) / (count(*) - 2)
            / regr_sxx(daily_return, market)) AS beta_error
FROM sane LEFT JOIN lines USING (ticker)
GROUP BY ticker, beta, alpha_daily, r_squared
