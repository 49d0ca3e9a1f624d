WITH priced AS (
    SELECT ticker, count(*) AS priced_days, max(trade_date) AS last_date FROM bars GROUP BY ticker
)
SELECT ticker, 'not_in_master' AS problem, priced_days, last_date,
       (SELECT min(m.ticker) FROM security_master m
        WHERE trim(upper(m.ticker), ' ') = trim(p.ticker, ' ')) AS near_match
FROM priced p ANTI JOIN security_master USING (ticker)
UNION ALL
SELECT ticker, 'never_priced', 0, NULL,
       (SELECT min(p.ticker) FROM priced p WHERE trim(upper(m.ticker), ' ') = trim(p.ticker, ' '))
FROM security_master m ANTI JOIN priced USING (ticker)
UNION ALL
SELECT ticker, 'incomplete', priced_days, last_date, NULL
FROM priced JOIN security_master USING (ticker)
WHERE security_name IS NULL OR sector IS NULL
