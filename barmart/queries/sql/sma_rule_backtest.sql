WITH tested AS (
    SELECT ticker, bar_no, if(abs(daily_return) > 0.5, 1, 1 + daily_return) AS growth,
           lag(sma_20 > 1.000000001 * sma_50) OVER (PARTITION BY ticker ORDER BY bar_no) AS held
    FROM bars
    QUALIFY bar_no > 50
)
SELECT ticker, count(*) AS tested_bars, count(*) FILTER (held) AS held_bars,
       count(*) FILTER (held AND NOT held_before) AS entries,
       coalesce(product(growth) FILTER (held), 1) AS rule_growth, product(growth) AS hold_growth
FROM (
    SELECT *, lag(held, 1, false) OVER (PARTITION BY ticker ORDER BY bar_no) AS held_before
    FROM tested)
GROUP BY ticker
