WITH assigned AS (
    SELECT b.ticker, strftime(trade_date, '%Y-%m') AS in_month, close, volume,
           if(change_id IS NULL, b.sector, coalesce(c.sector, 'Unknown')) AS in_sector
    FROM bars b LEFT JOIN security_changes c
      ON c.ticker = b.ticker AND epoch_us(changed_at) < epoch_us(trade_date)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY b.ticker, trade_date ORDER BY changed_at DESC, change_id DESC)
)
SELECT ['sector_month', 'sector', 'month', 'total'][1 + grouping(in_sector, in_month)] AS grain,
       coalesce(in_sector, 'ALL') AS sector, coalesce(in_month, 'ALL') AS trade_month,
       count(*) AS bar_count, count(DISTINCT ticker) AS ticker_count,
       coalesce(sum(close * volume) FILTER (volume > 0), 0) AS turnover
FROM assigned
GROUP BY CUBE (in_sector, in_month)
HAVING count(*) > 0
