SELECT date_trunc('month', trade_date)::DATE AS month_start, count(*) AS fact_rows,
       count(daily_return) AS return_rows, count(DISTINCT ticker) AS ticker_count,
       min(ticker) AS first_ticker, max(ticker) AS last_ticker, max(trade_date) AS last_date,
       0::BIGINT AS misplaced_rows
FROM fact
GROUP BY month_start
