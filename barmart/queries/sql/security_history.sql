WITH records AS (
    SELECT ticker, coalesce(security_name, ticker) AS security_name,
           coalesce(sector, 'Unknown') AS sector, changed_at
    FROM (SELECT * FROM security_master UNION ALL BY NAME SELECT * FROM security_changes)
    QUALIFY row_number() OVER (PARTITION BY ticker, changed_at ORDER BY change_id DESC) = 1
),
changed AS (
    SELECT * FROM records
    QUALIFY [security_name, sector] IS DISTINCT FROM
        lag([security_name, sector]) OVER (PARTITION BY ticker ORDER BY changed_at NULLS FIRST)
)
SELECT ticker, row_number() OVER in_time AS version_no, security_name, sector,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to,
       valid_to IS NULL AS is_current
FROM changed
WINDOW in_time AS (PARTITION BY ticker ORDER BY changed_at NULLS FIRST)
