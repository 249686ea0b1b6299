-- clean_incidents: one row per incident, names in their most used spelling, grades repaired (DuckDB dialect).
WITH once AS (
    SELECT DISTINCT * FROM incidents
), trimmed AS (
    SELECT *, NULLIF(TRIM(REPLACE(unit, chr(160), ' '), ' '), '') AS u, NULLIF(TRIM(REPLACE(category, chr(160), ' '), ' '), '') AS c,
           TRIM(REPLACE(harm_level, chr(160), ' '), ' ') AS h
    FROM once
), units AS (
    SELECT LOWER(u) AS name, u AS chosen FROM trimmed WHERE u IS NOT NULL GROUP BY u
    QUALIFY ROW_NUMBER() OVER (PARTITION BY LOWER(u) ORDER BY COUNT(*) DESC, u) = 1
), categories AS (
    SELECT LOWER(c) AS name, c AS chosen FROM trimmed WHERE c IS NOT NULL GROUP BY c
    QUALIFY ROW_NUMBER() OVER (PARTITION BY LOWER(c) ORDER BY COUNT(*) DESC, c) = 1
), cleaned AS (
    SELECT t.*, n.chosen AS new_unit, k.chosen AS new_category, CASE WHEN REGEXP_FULL_MATCH(h, '[A-Ia-i]') THEN UPPER(h) END AS new_level
    FROM trimmed t LEFT JOIN units n ON n.name = LOWER(t.u) LEFT JOIN categories k ON k.name = LOWER(t.c)
)
SELECT incident_id, occurred_at, reported_at, new_unit AS unit, new_category AS category, new_level AS harm_level, narrative,
       new_unit IS DISTINCT FROM unit OR new_category IS DISTINCT FROM category OR new_level IS DISTINCT FROM harm_level AS changed
FROM cleaned
