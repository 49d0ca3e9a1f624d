SELECT ticker, trade_date, daily_return,
       CASE WHEN EXISTS (
                SELECT 1 FROM corporate_actions a
                WHERE action_type = 'split' AND upper(a.ticker) = b.ticker
                  AND ex_date > previous_date AND ex_date <= trade_date) THEN 'split'
            WHEN abs(across) <= 0.5 THEN 'spike'
            WHEN abs(previous_return) > 0.5 AND abs(over_two) <= 0.5 THEN 'rebound'
            ELSE 'unexplained' END AS cause
FROM (
    SELECT *, lag(trade_date) OVER by_day AS previous_date,
           lag(daily_return) OVER by_day AS previous_return,
           lead(close) OVER by_day / lag(close) OVER by_day - 1 AS across,
           close / lag(close, 2) OVER by_day - 1 AS over_two
    FROM bars
    WINDOW by_day AS (PARTITION BY ticker ORDER BY trade_date)) b
WHERE abs(daily_return) > 0.5
