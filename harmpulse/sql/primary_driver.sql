-- primary_driver: reference query over the incidents tables (DuckDB dialect).
WITH scored AS (
    SELECT incident_id, occurred_at, reported_at, unit, category, harm_level,
           CAST(occurred_at AS DATE) AS day,
           CASE harm_level WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 WHEN 'E' THEN 5
                           WHEN 'F' THEN 6 WHEN 'G' THEN 7 WHEN 'H' THEN 8 WHEN 'I' THEN 9 END AS raw_level,
           (CASE harm_level WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 WHEN 'E' THEN 5
                            WHEN 'F' THEN 6 WHEN 'G' THEN 7 WHEN 'H' THEN 8 WHEN 'I' THEN 9 END) ** 2 AS weighted_score_d
    FROM incidents
), s AS (
    SELECT * EXCLUDE (weighted_score_d), CAST(weighted_score_d AS INTEGER) AS weighted_score FROM scored
), cube AS (
    SELECT day, unit, category, CAST(COALESCE(SUM(raw_level), 0) AS BIGINT) AS rpn
    FROM s WHERE unit IS NOT NULL AND category IS NOT NULL GROUP BY day, unit, category
), bd AS (SELECT * FROM cube WHERE day = (SELECT MAX(day) FROM s)),
top AS (
    SELECT unit, category, ROW_NUMBER() OVER (PARTITION BY unit ORDER BY rpn DESC, category) AS rn FROM bd
)
SELECT u.unit, COALESCE(top.category, 'N/A') AS primary_driver
FROM (SELECT DISTINCT unit FROM s WHERE unit IS NOT NULL) u LEFT JOIN top ON top.unit = u.unit AND top.rn = 1
