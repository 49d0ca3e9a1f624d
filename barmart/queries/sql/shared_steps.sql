-- Steps that the other statements build on. Those a statement does not use are never evaluated.
WITH
landed AS (
    SELECT 'raw_prices' AS source, * FROM raw_prices
    UNION ALL SELECT 'full_extract', * FROM full_extract
    UNION ALL SELECT 'nightly_extracts', * FROM nightly_extracts
    UNION ALL SELECT 'raw_and_nightly', * FROM raw_prices
    UNION ALL SELECT 'raw_and_nightly', * FROM nightly_extracts
    UNION ALL SELECT 'full_and_loaded', * FROM full_extract
    UNION ALL SELECT 'full_and_loaded', * FROM nightly_extracts n
    WHERE NOT EXISTS (SELECT 1 FROM full_extract f WHERE f.ticker = n.ticker AND f.date >= n.date)
      AND NOT EXISTS (
          SELECT 1 FROM nightly_extracts e
          WHERE e.ticker = n.ticker AND e.date >= n.date AND e.ingested_at < n.ingested_at)
),
all_versions AS NOT MATERIALIZED (
    SELECT source, ticker AS spelling, upper(ticker) AS ticker, date::DATE AS trade_date,
           if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
           if(isnan(low), NULL, low) AS low, close, volume, ingested_at
    FROM landed
    WHERE isfinite(close) AND close > 0
),
ranked_versions AS NOT MATERIALIZED (
    SELECT *,
           row_number() OVER (
               PARTITION BY source, ticker, trade_date
               ORDER BY ingested_at DESC, close DESC, volume DESC, open DESC, high DESC, low DESC
           ) AS seniority
    FROM all_versions
),
all_staged AS NOT MATERIALIZED (
    SELECT * FROM ranked_versions
    QUALIFY seniority = min(seniority) OVER (PARTITION BY source, spelling, trade_date)
),
series AS NOT MATERIALIZED (
    SELECT 'staged' AS kind, * FROM all_staged
    UNION ALL SELECT 'bars', * FROM ranked_versions WHERE seniority = 1
),
moves AS NOT MATERIALIZED (
    SELECT *,
           row_number() OVER along AS bar_no,
           close / lag(close) OVER along - 1 AS daily_return,
           ln(close / lag(close) OVER along) AS log_return
    FROM series
    WINDOW along AS (PARTITION BY kind, source, ticker ORDER BY trade_date, close, volume)
),
measured AS NOT MATERIALIZED (
    SELECT *, CASE WHEN losses > 0 THEN 100 * gains / (gains + losses) END AS rsi_14
    FROM (
        SELECT *,
               avg(close) OVER (along ROWS 19 PRECEDING) AS sma_20,
               avg(close) OVER (along ROWS 49 PRECEDING) AS sma_50,
               stddev_samp(daily_return) OVER (along ROWS 19 PRECEDING) * sqrt(252) AS ann_vol_20,
               sum(greatest(daily_return, 0)) OVER (along ROWS 13 PRECEDING) AS gains,
               sum(greatest(-daily_return, 0)) OVER (along ROWS 13 PRECEDING) AS losses
        FROM moves
        WINDOW along AS (PARTITION BY kind, source, ticker ORDER BY bar_no))
),
described AS NOT MATERIALIZED (
    SELECT measured.*,
           coalesce(security_name, ticker) AS security_name,
           coalesce(sector, 'Unknown') AS sector
    FROM measured LEFT JOIN security_master USING (ticker)
),
versions AS (SELECT * FROM all_versions WHERE source = 'raw_prices'),
all_bars AS NOT MATERIALIZED (SELECT * EXCLUDE (kind) FROM described WHERE kind = 'bars'),
all_facts AS NOT MATERIALIZED (SELECT * EXCLUDE (kind) FROM described WHERE kind = 'staged'),
bars AS MATERIALIZED (SELECT * FROM all_bars WHERE source = 'raw_prices'),
fact AS (SELECT * FROM all_facts WHERE source = 'raw_prices'),
sane AS (
    SELECT ticker, sector, trade_date, daily_return,
           avg(daily_return) OVER (PARTITION BY trade_date) AS market
    FROM bars
    WHERE abs(daily_return) <= 0.5
),
comparable AS (
    SELECT a.ticker, b.ticker AS peer, count(*) AS common_days,
           corr(a.daily_return, b.daily_return) AS return_corr
    FROM sane a JOIN sane b ON a.trade_date = b.trade_date AND a.ticker <> b.ticker
    GROUP BY ALL
    HAVING count(*) >= 60
       AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
),
run_returns AS (
    SELECT source, ticker, daily_return,
           CASE WHEN count(*) OVER day = count(DISTINCT ticker) OVER (PARTITION BY source)
                THEN avg(daily_return) OVER day END AS market
    FROM all_facts
    WHERE daily_return IS NOT NULL
    WINDOW day AS (PARTITION BY source, trade_date)
),
run_factors AS (
    SELECT source, ticker, round(beta, 3) AS beta, round(alpha, 5) AS alpha_daily,
           round(252 * alpha, 4) AS ann_alpha
    FROM (
        SELECT source, ticker,
               if(min(market) < max(market), regr_slope(daily_return, market), NULL) AS beta,
               if(min(market) < max(market), regr_intercept(daily_return, market), NULL) AS alpha
        FROM run_returns
        GROUP BY source, ticker)
),
run_gates AS (
    SELECT source,
           count(*) = count(DISTINCT (ticker, trade_date)) AS grain_is_unique,
           grain_is_unique AND count(*) FILTER (abs(daily_return) > 0.5) = 0 AS gate_passed
    FROM all_facts
    GROUP BY source
),
run_securities AS (
    SELECT source, row_number() OVER (PARTITION BY source ORDER BY ticker) AS security_id,
           ticker, security_name, sector, count(*) AS fact_rows,
           min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM all_facts
    GROUP BY source, ticker, security_name, sector
),
weekdays AS (
    SELECT day::DATE AS trade_date, row_number() OVER (ORDER BY day DESC) AS age
    FROM (
        SELECT unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY)) AS day
        FROM versions)
    WHERE isodow(day) <= 5
),
reviewed_requests AS (
    SELECT *, CASE WHEN n_days < 1 THEN 'bad_days'
                   WHEN unknown_tickers > 0 THEN 'unknown_ticker'
                   ELSE 'ok' END AS status
    FROM (
        SELECT *, (
            SELECT count(*) FROM (SELECT DISTINCT unnest(r.tickers) AS entry)
            WHERE NOT EXISTS (SELECT 1 FROM versions WHERE ticker = entry)) AS unknown_tickers
        FROM run_requests r)
),
requested_bars AS (
    SELECT request_id, ticker, trade_date, close
    FROM reviewed_requests, bars JOIN weekdays USING (trade_date)
    WHERE status = 'ok' AND age <= coalesce(n_days, 600)
      AND (coalesce(len(tickers), 0) = 0 OR list_contains(tickers, ticker))
),
answers AS (
    SELECT *, if(json_valid(body), body, '{}')::JSON AS answer
    FROM feed_responses
    WHERE http_status = 200
),
answer_arrays AS (
    SELECT response_id, name, json_type(answer -> name) = 'ARRAY' AS is_array,
           json_extract(answer -> name, '$[*]') AS entries
    FROM answers, unnest(['dates', 'open', 'high', 'low', 'close', 'volume']) names(name)
),
good_answers AS (
    SELECT response_id, max(len(entries)) AS bar_count
    FROM answer_arrays
    WHERE is_array AND len(entries) = len([entry FOR entry IN entries IF CASE
        WHEN name = 'dates' THEN regexp_full_match(entry ->> '$', '\d{4}-\d\d-\d\d')
                             AND try_cast(entry ->> '$' AS DATE) >= DATE '0001-01-01'
        WHEN coalesce(json_type(entry), 'NULL') = 'NULL' THEN true
        WHEN name = 'volume' THEN json_type(entry) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                              AND try_cast(entry AS BIGINT) = try_cast(entry AS DOUBLE)
        ELSE json_type(entry) IN ('BIGINT', 'UBIGINT', 'DOUBLE') END])
    GROUP BY response_id
    HAVING count(*) = 6 AND min(len(entries)) = max(len(entries))
),
feed_bars AS (
    SELECT response_id, i::INT AS bar_index, ticker, (answer -> 'dates' ->> i)::TIMESTAMP AS date,
           (answer -> 'open' ->> i)::DOUBLE AS open, (answer -> 'high' ->> i)::DOUBLE AS high,
           (answer -> 'low' ->> i)::DOUBLE AS low, (answer -> 'close' ->> i)::DOUBLE AS close,
           (answer -> 'volume' ->> i)::BIGINT AS volume, fetched_at AS ingested_at
    FROM answers JOIN good_answers USING (response_id), unnest(range(bar_count)) positions(i)
),
reported_splits AS (
    SELECT upper(ticker) AS ticker, ex_date, amount
    FROM corporate_actions
    WHERE action_type = 'split' AND ex_date IS NOT NULL AND isfinite(amount) AND amount > 0
    QUALIFY row_number() OVER (
        PARTITION BY upper(ticker), ex_date ORDER BY announced_at DESC, action_id DESC) = 1
),
split_adjusted AS MATERIALIZED (
    SELECT b.ticker, trade_date, bar_no, close, close / coalesce(product(amount), 1) AS level,
           coalesce(list(level) OVER (PARTITION BY b.ticker ORDER BY bar_no
                                      ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING), []) AS later
    FROM (SELECT *, max(trade_date) OVER (PARTITION BY ticker) AS last_date FROM bars) b
    LEFT JOIN reported_splits s
           ON s.ticker = b.ticker AND ex_date > trade_date AND ex_date <= last_date
    GROUP BY b.ticker, trade_date, bar_no, close
),
repairs AS (
    WITH RECURSIVE walk AS (
        SELECT ticker, bar_no, NULL::VARCHAR AS repair, 1::DOUBLE AS step, level AS last_kept
        FROM split_adjusted WHERE bar_no = 1
        UNION ALL
        SELECT a.ticker, a.bar_no, CASE
                   WHEN abs(level / last_kept - 1) <= 0.5 THEN NULL
                   WHEN len([c FOR c IN later IF abs(c / last_kept - 1) <= 0.5]) > 0 THEN 'spike'
                   WHEN len(later) < 3 THEN 'unconfirmed'
                   ELSE 'level_break' END AS found,
               if(found = 'level_break', level / last_kept, 1),
               if(found IN ('spike', 'unconfirmed'), last_kept, level)
        FROM walk w JOIN split_adjusted a ON a.ticker = w.ticker AND a.bar_no = w.bar_no + 1)
    SELECT ticker, trade_date, close,
           if(repair IN ('spike', 'unconfirmed'), NULL, level * coalesce(product(step) OVER (
               PARTITION BY ticker ORDER BY bar_no
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1)) AS repaired_close,
           repair
    FROM walk JOIN split_adjusted USING (ticker, bar_no)
),
nightly_decisions AS (
    SELECT *,
           NOT EXISTS (SELECT 1 FROM raw_prices r WHERE r.ticker = n.ticker AND r.date >= n.date)
           AND NOT EXISTS (
               SELECT 1 FROM nightly_extracts e
               WHERE e.ticker = n.ticker AND e.date >= n.date AND e.ingested_at < n.ingested_at
           ) AS admitted
    FROM nightly_extracts n
)
