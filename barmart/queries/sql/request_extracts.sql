SELECT request_id, status, unknown_tickers,
       if(status = 'ok', count(ticker), NULL) AS bar_rows,
       if(status = 'ok', count(DISTINCT ticker), NULL) AS ticker_count,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM reviewed_requests LEFT JOIN requested_bars USING (request_id)
GROUP BY request_id, status, unknown_tickers
