WITH days AS (
    SELECT ticker, trade_date
    FROM (SELECT ticker, min(trade_date) AS first, max(trade_date) AS last FROM bars GROUP BY ALL)
    JOIN weekdays ON trade_date BETWEEN first AND last
)
SELECT d.ticker, d.trade_date, close, b.trade_date AS source_date,
       b.trade_date < d.trade_date AS is_filled
FROM days d ASOF JOIN bars b ON b.ticker = d.ticker AND b.trade_date <= d.trade_date
