WITH means AS (SELECT sector, trade_date, avg(daily_return) AS r FROM sane GROUP BY ALL)
SELECT date_trunc('quarter', a.trade_date)::DATE AS quarter_start,
       a.sector AS sector_a, b.sector AS sector_b, count(*) AS common_days,
       if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS return_corr
FROM means a JOIN means b ON a.trade_date = b.trade_date AND a.sector < b.sector
GROUP BY quarter_start, sector_a, sector_b
HAVING count(*) >= 20
