-- The counts that approx_landing_coverage estimates.
SELECT coalesce(month, year, 'ALL') AS period_label, count(*) AS row_count,
       count(DISTINCT upper(ticker)) AS tickers, count(DISTINCT (upper(ticker), date::DATE)) AS bars
FROM (SELECT *, strftime(date, '%Y') AS year, strftime(date, '%Y-%m') AS month FROM raw_prices)
GROUP BY ROLLUP (year, month)
