-- filter_period_timestamps: reference query over the incidents tables (DuckDB dialect).
SELECT incident_id, occurred_at, unit, category, harm_level FROM incidents
WHERE occurred_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-06-30 00:00:00'
