WITH members AS (
    SELECT ticker, bool_and(source = 'nightly_extracts') AS is_new
    FROM all_versions
    WHERE source IN ('raw_prices', 'nightly_extracts')
    GROUP BY ticker
),
edits AS (
    SELECT * FROM security_changes
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY changed_at DESC, change_id DESC) = 1
),
states AS (
    SELECT ticker, is_new,
           [coalesce(m.security_name, ticker), coalesce(m.sector, 'Unknown')] AS was,
           if(change_id IS NULL, was,
              [coalesce(e.security_name, ticker), coalesce(e.sector, 'Unknown')]) AS state
    FROM members LEFT JOIN security_master m USING (ticker) LEFT JOIN edits e USING (ticker)
)
SELECT row_number() OVER (ORDER BY is_new, ticker) AS security_id, ticker,
       state[1] AS security_name, state[2] AS sector,
       CASE WHEN is_new THEN 'inserted' WHEN state = was THEN 'kept' ELSE 'updated' END AS outcome
FROM states
