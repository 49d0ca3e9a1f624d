WITH used AS (
    SELECT *, avg(daily_return) OVER (
                  PARTITION BY sector, trade_date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
              ) - market AS excess
    FROM sane
    QUALIFY excess IS NOT NULL
),
-- The sector's coefficient is the slope on the part of its excess that the market leaves open.
separated AS (
    SELECT *, excess - market * regr_slope(excess, market) OVER (PARTITION BY ticker) AS own_part
    FROM used
),
sloped AS (
    SELECT *, if(var_pop(own_part) OVER security > 1e-12 * var_pop(market) OVER security
                 AND min(market) OVER security < max(market) OVER security,
                 regr_slope(daily_return, own_part) OVER security, NULL) AS sector_beta
    FROM separated
    WINDOW security AS (PARTITION BY ticker)
)
SELECT ticker, sector, count(*) AS return_count,
       regr_intercept(daily_return - sector_beta * excess, market) AS alpha_daily,
       regr_slope(daily_return - sector_beta * excess, market) AS market_beta, sector_beta
FROM sloped
GROUP BY ticker, sector, sector_beta
HAVING count(*) >= 60
