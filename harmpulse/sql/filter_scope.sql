-- filter_scope: reference query over the incidents tables (DuckDB dialect).
SELECT incident_id, occurred_at, unit, category, harm_level FROM incidents WHERE unit = 'Emergency Dept'
