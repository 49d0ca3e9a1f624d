-- The observed columns of security_segments.
SELECT ticker, regr_slope(daily_return, market) AS beta,
       stddev(daily_return) * sqrt(252) AS ann_vol, log_turnover
FROM sane
JOIN (
    SELECT ticker, ln(avg(close * volume)) AS log_turnover
    FROM bars WHERE volume > 0 GROUP BY ticker
) USING (ticker)
GROUP BY ticker, log_turnover
HAVING count(*) >= 60
