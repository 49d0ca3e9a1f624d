WITH RECURSIVE smoothed AS (
    SELECT ticker, bar_no, trade_date, close AS ema_20, close AS ema_50, NULL::DOUBLE AS variance
    FROM bars
    WHERE bar_no = 1
    UNION ALL
    SELECT b.ticker, b.bar_no, b.trade_date,
           ema_20 + (close - ema_20) * 2 / 21, ema_50 + (close - ema_50) * 2 / 51,
           coalesce(0.94 * variance + 0.06 * daily_return ** 2, daily_return ** 2)
    FROM smoothed s JOIN bars b ON b.ticker = s.ticker AND b.bar_no = s.bar_no + 1
)
SELECT ticker, trade_date, ema_20, ema_50, sqrt(252 * variance) AS ewma_vol FROM smoothed
