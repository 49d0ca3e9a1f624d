SELECT row_number() OVER (ORDER BY return_corr DESC, ticker_a, ticker_b)::INT AS pair_rank, *
FROM (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b,
           round(corr(a.daily_return, b.daily_return), 3) AS return_corr
    FROM fact a JOIN fact b ON a.trade_date = b.trade_date AND a.ticker < b.ticker
    WHERE a.daily_return IS NOT NULL AND b.daily_return IS NOT NULL
    GROUP BY ALL
    HAVING min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return))
QUALIFY pair_rank <= 5
