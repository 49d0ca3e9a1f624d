WITH notices AS (
    SELECT upper(ticker) AS security, action_type, ex_date, amount
    FROM corporate_actions
    WHERE action_type IN ('split', 'dividend') AND ex_date IS NOT NULL
      AND isfinite(amount) AND amount > 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY security, action_type, ex_date ORDER BY announced_at DESC, action_id DESC)
),
factors AS (
    SELECT security, ex_date,
           if(action_type = 'split', 1 / amount,
              1 - amount / arg_max(close, trade_date) FILTER (trade_date < ex_date)) AS factor
    FROM notices JOIN bars ON ticker = security
    GROUP BY security, action_type, ex_date, amount
    HAVING ex_date <= max(trade_date) AND factor > 0
)
SELECT ticker, trade_date, close, coalesce(product(factor), 1) AS adj_factor,
       close * adj_factor AS adj_close
FROM bars LEFT JOIN factors ON ticker = security AND ex_date > trade_date
GROUP BY ticker, trade_date, close
