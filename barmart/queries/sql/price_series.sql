SELECT trade_date, close, sma_20, sma_50 FROM fact WHERE ticker = 'UVAQIX'
