WITH marts AS (SELECT * FROM all_facts WHERE source = 'full_extract'),
pairs AS (
    SELECT a.ticker, b.ticker AS other_ticker,
           round(corr(a.daily_return, b.daily_return), 3) AS figure
    FROM marts a JOIN marts b ON a.trade_date = b.trade_date AND a.ticker < b.ticker
    WHERE a.daily_return IS NOT NULL AND b.daily_return IS NOT NULL
    GROUP BY ALL
    HAVING min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
)
SELECT 'movers' AS report,
       row_number() OVER (ORDER BY abs(daily_return) DESC, ticker, close) AS line_no,
       ticker, NULL AS other_ticker, round(100 * daily_return, 2) AS figure
FROM marts
WHERE trade_date = (SELECT max(trade_date) FROM marts)
UNION ALL
SELECT 'pairs', row_number() OVER (ORDER BY figure DESC, ticker, other_ticker) AS line_no, *
FROM pairs
QUALIFY line_no <= 5
