SELECT ticker, trade_date, n.close, n.daily_return, n.sma_20, n.sma_50, n.ann_vol_20, n.rsi_14
FROM all_bars n LEFT JOIN bars o USING (ticker, trade_date)
WHERE n.source = 'raw_and_nightly'
QUALIFY bool_or(n.close IS DISTINCT FROM o.close) OVER (
    PARTITION BY ticker ORDER BY trade_date ROWS 49 PRECEDING)
