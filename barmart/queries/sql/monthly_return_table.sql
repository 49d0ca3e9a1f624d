WITH months AS (
    SELECT ticker, year(trade_date)::INT AS trade_year, month(trade_date) AS month_no,
           arg_max(close, trade_date) AS last_close,
           lag(last_close) OVER (PARTITION BY ticker ORDER BY trade_year, month_no) AS base,
           last_close / base - 1 AS r
    FROM bars
    GROUP BY ticker, trade_year, month_no
)
SELECT ticker, trade_year, r[1] AS m01, r[2] AS m02, r[3] AS m03, r[4] AS m04, r[5] AS m05,
       r[6] AS m06, r[7] AS m07, r[8] AS m08, r[9] AS m09, r[10] AS m10, r[11] AS m11, r[12] AS m12,
       year_return
FROM (
    SELECT ticker, trade_year, map_from_entries(list((month_no, r))) AS r,
           last(last_close ORDER BY month_no) / first(base ORDER BY month_no) - 1 AS year_return
    FROM months
    GROUP BY ticker, trade_year)
