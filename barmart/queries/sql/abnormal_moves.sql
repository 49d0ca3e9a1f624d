WITH residuals AS (
    SELECT *, count(*) OVER security AS n,
           daily_return - regr_intercept(daily_return, market) OVER security
               - market * regr_slope(daily_return, market) OVER security AS residual
    FROM sane
    WINDOW security AS (PARTITION BY ticker)
    QUALIFY n >= 60 AND min(market) OVER security < max(market) OVER security
)
SELECT ticker, trade_date, daily_return, residual, residual / spread AS z_score
FROM (
    SELECT *, sqrt(sum(residual ** 2) OVER (PARTITION BY ticker) / (n - 2)) AS spread
    FROM residuals)
WHERE spread >= 1e-9 AND abs(residual / spread) > 4
