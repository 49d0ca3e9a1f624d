SELECT ticker, trade_date, close, daily_return, sma_20, sma_50, ann_vol_20, rsi_14
FROM bars
QUALIFY bar_no = max(bar_no) OVER (PARTITION BY ticker)
