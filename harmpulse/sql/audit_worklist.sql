-- audit_worklist: the last three days' reports in the primary category of every accelerating unit (DuckDB dialect).
WITH s AS (
    SELECT *, CAST(occurred_at AS DATE) AS day,
           CASE WHEN harm_level IN ('A', 'B', 'C', 'D', 'E', 'F', 'G', 'H', 'I') THEN ASCII(harm_level) - 64 END AS level
    FROM incidents
), cube AS (
    SELECT unit, category, day, COALESCE(SUM(level), 0) AS rpn FROM s WHERE unit IS NOT NULL AND category IS NOT NULL GROUP BY unit, category, day
), ud AS (SELECT unit, day, SUM(rpn) AS total_rpn FROM cube GROUP BY unit, day),
vel AS (SELECT *, (total_rpn - LAG(total_rpn, 7) OVER (PARTITION BY unit ORDER BY day)) / 7.0 AS velocity FROM ud),
acc AS (SELECT *, (velocity - LAG(velocity, 7) OVER (PARTITION BY unit ORDER BY day)) / 7.0 AS acceleration FROM vel),
latest AS (SELECT * FROM acc WHERE acceleration IS NOT NULL QUALIFY ROW_NUMBER() OVER (PARTITION BY unit ORDER BY day DESC) = 1),
drivers AS (
    SELECT unit, category FROM cube WHERE day = (SELECT MAX(day) FROM s) QUALIFY ROW_NUMBER() OVER (PARTITION BY unit ORDER BY rpn DESC, category) = 1
)
SELECT DISTINCT s.incident_id, s.unit, s.category, l.acceleration, s.occurred_at, s.reported_at, s.harm_level, s.narrative
FROM s JOIN drivers d ON d.unit = s.unit AND d.category = s.category JOIN latest l ON l.unit = s.unit
WHERE ROUND(l.acceleration, 9) > 0 AND s.day > (SELECT MAX(day) FROM s) - 3
