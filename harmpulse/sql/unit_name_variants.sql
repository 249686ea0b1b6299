-- unit_name_variants: reference query over the incidents tables (DuckDB dialect).
WITH vals AS (
    SELECT unit, CAST(COUNT(*) AS BIGINT) AS reports,
           lower(regexp_replace(replace(unit, chr(160), ' '), '^ +| +$', '', 'g')) AS unit_key
    FROM incidents WHERE unit IS NOT NULL GROUP BY unit
)
SELECT unit_key, unit, reports FROM vals
WHERE unit_key IN (SELECT unit_key FROM vals GROUP BY unit_key HAVING COUNT(*) > 1)
