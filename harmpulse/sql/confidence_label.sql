-- confidence_label: reference query over the incidents tables (DuckDB dialect).
WITH m AS (
    SELECT request_id,
           CAST(CASE tolerance_mode WHEN 'Zero Tolerance (1σ)' THEN 1 WHEN 'Standard (2σ)' THEN 2 WHEN 'Critical Only (3σ)' THEN 3 END AS INTEGER) AS k
    FROM brief_requests
)
SELECT request_id, k, CASE k WHEN 1 THEN '68%' WHEN 2 THEN '95%' WHEN 3 THEN '99.7%' ELSE '95%' END AS confidence FROM m
