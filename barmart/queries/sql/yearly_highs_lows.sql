SELECT ticker, trade_date, if(close > highest, 'high', 'low') AS kind, close,
       if(close > highest, highest, lowest) AS previous_extreme,
       (SELECT max(e.trade_date) FROM bars e
        WHERE e.ticker = b.ticker AND e.trade_date < b.trade_date
          AND e.close = if(b.close > highest, highest, lowest)) AS previous_date
FROM (
    SELECT *, max(close) OVER past AS highest, min(close) OVER past AS lowest,
           min(trade_date) OVER (PARTITION BY ticker) AS first_date
    FROM bars
    WINDOW past AS (
        PARTITION BY ticker ORDER BY trade_date
        RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)) b
WHERE trade_date - first_date >= 364 AND (close > highest OR close < lowest)
