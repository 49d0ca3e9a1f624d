WITH runs AS (
    SELECT run_no, source,
           (SELECT gate_passed FROM run_gates g WHERE g.source = r.source) IS NOT FALSE AS passed,
           (SELECT count(*) FROM landed l WHERE l.source = r.source) AS landed_rows,
           coalesce(sum(fact_rows), 0)::BIGINT AS staged_rows,
           count(ticker) AS securities,
           count(*) FILTER (fact_rows > 1) AS estimates
    FROM (VALUES (1, 'full_extract'), (2, 'raw_prices')) r(run_no, source)
    LEFT JOIN run_securities USING (source)
    GROUP BY run_no, r.source
),
outputs AS (
    SELECT run_no, source, output_name, size, written
    FROM runs, LATERAL (VALUES
        ('landing', landed_rows, true),
        ('staging', staged_rows, true),
        ('dimension', securities, true),
        ('fact', staged_rows, true),
        ('factor', estimates, passed),
        ('export_dimension', securities, passed),
        ('export_fact', staged_rows, passed),
        ('export_factor', estimates, passed)) o(output_name, size, written)
)
SELECT output_name,
       coalesce(arg_max(size, run_no) FILTER (written), 0) AS row_count,
       arg_max(source, run_no) FILTER (written) AS written_by
FROM outputs
GROUP BY output_name
