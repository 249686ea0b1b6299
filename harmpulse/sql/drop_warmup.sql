-- drop_warmup: reference query over the incidents tables (DuckDB dialect).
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
), fc AS (
    SELECT day, unit, CAST(SUM(rpn) AS BIGINT) AS total_rpn FROM cube GROUP BY day, unit
), rv AS (
    SELECT *, (total_rpn - LAG(total_rpn, 7) OVER (PARTITION BY unit ORDER BY day)) / 7.0 AS velocity FROM fc
), rawpanel AS (
    SELECT unit, day, total_rpn, velocity,
           (velocity - LAG(velocity, 7) OVER (PARTITION BY unit ORDER BY day)) / 7.0 AS acceleration
    FROM rv
)
SELECT unit, day, total_rpn, velocity, acceleration FROM rawpanel WHERE acceleration IS NOT NULL
