WITH RECURSIVE smoothed AS (
    SELECT ticker, max(bar_no) AS bar_no, max(trade_date) AS trade_date,
           avg(greatest(daily_return, 0)) AS avg_gain, avg(greatest(-daily_return, 0)) AS avg_loss
    FROM bars
    WHERE bar_no BETWEEN 2 AND 15
    GROUP BY ticker
    HAVING count(*) = 14
    UNION ALL
    SELECT b.ticker, b.bar_no, b.trade_date,
           (13 * avg_gain + greatest(daily_return, 0)) / 14,
           (13 * avg_loss + greatest(-daily_return, 0)) / 14
    FROM smoothed s JOIN bars b ON b.ticker = s.ticker AND b.bar_no = s.bar_no + 1
)
SELECT ticker, trade_date, avg_gain, avg_loss,
       if(avg_loss > 0, 100 * avg_gain / (avg_gain + avg_loss), NULL) AS rsi_14
FROM smoothed
