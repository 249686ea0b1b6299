-- filter_period_days: reference query over the incidents tables (DuckDB dialect).
SELECT incident_id, occurred_at, unit, category, harm_level FROM incidents
WHERE CAST(occurred_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
