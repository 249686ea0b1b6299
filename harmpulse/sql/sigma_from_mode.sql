-- sigma_from_mode: reference query over the incidents tables (DuckDB dialect).
SELECT request_id, tolerance_mode,
       CAST(CASE tolerance_mode WHEN 'Zero Tolerance (1σ)' THEN 1 WHEN 'Standard (2σ)' THEN 2 WHEN 'Critical Only (3σ)' THEN 3 END AS INTEGER) AS k
FROM brief_requests
