SELECT dense_rank() OVER (ORDER BY ticker) AS security_id, ticker, trade_date, close, volume,
       daily_return, log_return, sma_20, sma_50, ann_vol_20, rsi_14
FROM fact
