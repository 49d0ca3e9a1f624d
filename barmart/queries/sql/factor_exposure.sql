SELECT ticker, beta, alpha_daily, ann_alpha
FROM run_factors JOIN run_gates USING (source)
WHERE source = 'full_extract' AND grain_is_unique
