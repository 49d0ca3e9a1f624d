WITH months AS (
    SELECT ticker, date_trunc('month', trade_date)::DATE AS month_start,
           arg_max(close, trade_date) AS close
    FROM bars
    GROUP BY ALL
),
scored AS (
    SELECT m.ticker, m.month_start, p.close / e.close - 1 AS momentum,
           m.close / p.close - 1 AS outcome
    FROM months m
    JOIN months p ON p.ticker = m.ticker AND p.month_start = m.month_start - INTERVAL 1 MONTH
    JOIN months e ON e.ticker = m.ticker AND e.month_start = m.month_start - INTERVAL 7 MONTHS
)
SELECT month_start, (1 + 10 * place // size)::INT AS decile, count(*) AS ticker_count,
       median(momentum) AS median_momentum, median(outcome) AS median_outcome
FROM (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY momentum, ticker) - 1 AS place,
           count(*) OVER (PARTITION BY month_start) AS size
    FROM scored)
GROUP BY ALL
