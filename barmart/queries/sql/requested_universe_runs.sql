WITH own_returns AS (
    SELECT *, close / lag(close) OVER (PARTITION BY request_id, ticker ORDER BY trade_date) - 1 AS r
    FROM requested_bars
    QUALIFY r IS NOT NULL
),
paired AS (
    SELECT *, max(abs(r)) OVER request <= 0.5 AS gate_passed,
           if(count(*) OVER day = count(DISTINCT ticker) OVER request, avg(r) OVER day, NULL) AS m
    FROM own_returns
    WINDOW request AS (PARTITION BY request_id), day AS (PARTITION BY request_id, trade_date)
)
SELECT request_id, ticker, gate_passed, count(m) AS complete_days,
       if(gate_passed AND min(m) < max(m), round(regr_slope(r, m), 3), NULL) AS beta,
       if(gate_passed AND min(m) < max(m), round(regr_intercept(r, m), 5), NULL) AS alpha_daily
FROM paired
GROUP BY request_id, ticker, gate_passed
