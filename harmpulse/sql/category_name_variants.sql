-- category_name_variants: reference query over the incidents tables (DuckDB dialect).
WITH vals AS (
    SELECT category, CAST(COUNT(*) AS BIGINT) AS reports,
           lower(regexp_replace(replace(category, chr(160), ' '), '^ +| +$', '', 'g')) AS category_key
    FROM incidents WHERE category IS NOT NULL GROUP BY category
)
SELECT category_key, category, reports FROM vals
WHERE category_key IN (SELECT category_key FROM vals GROUP BY category_key HAVING COUNT(*) > 1)
