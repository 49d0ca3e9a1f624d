SELECT ticker, trade_date,
       if(min(market) OVER recent < max(market) OVER recent,
          regr_slope(daily_return, market) OVER recent, NULL) AS beta_60,
       if(beta_60 IS NOT NULL AND min(daily_return) OVER recent < max(daily_return) OVER recent,
          corr(daily_return, market) OVER recent, NULL) AS corr_60
FROM sane
WINDOW recent AS (PARTITION BY ticker ORDER BY trade_date ROWS 59 PRECEDING)
QUALIFY count(*) OVER recent = 60
