SELECT security_id, s.ticker, sector, fact_rows, gate_passed, beta, alpha_daily, ann_alpha
FROM run_securities s
JOIN run_gates g USING (source)
LEFT JOIN run_factors f ON f.source = s.source AND f.ticker = s.ticker AND gate_passed
WHERE s.source = 'full_extract'
