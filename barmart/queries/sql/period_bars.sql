SELECT *,
       close / lag(close) OVER (PARTITION BY ticker, period_kind ORDER BY period_start) - 1
           AS period_return
FROM (
    SELECT ticker, period_kind, date_trunc(period_kind, trade_date)::DATE AS period_start,
           first(open ORDER BY trade_date) FILTER (isfinite(open) AND open > 0) AS open,
           max(high) FILTER (isfinite(high) AND high > 0) AS high,
           min(low) FILTER (isfinite(low) AND low > 0) AS low,
           last(close ORDER BY trade_date) AS close,
           (sum(volume) FILTER (volume >= 0))::BIGINT AS volume,
           count(*) AS bar_count
    FROM bars, unnest(['week', 'month']) kinds(period_kind)
    GROUP BY ticker, period_kind, period_start)
