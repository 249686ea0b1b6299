-- unit_benchmark: every report beside the mean and variance of its category in that year (DuckDB dialect).
WITH s AS (
    SELECT CAST(YEAR(occurred_at) AS INTEGER) AS year, unit, category, (ASCII(harm_level) - 64) ** 2 AS weight
    FROM incidents
    WHERE harm_level IN ('A', 'B', 'C', 'D', 'E', 'F', 'G', 'H', 'I') AND unit IS NOT NULL AND category IS NOT NULL
), judged AS (
    SELECT *, AVG(weight) OVER c AS mean, VAR_POP(weight) OVER c AS variance FROM s WINDOW c AS (PARTITION BY year, category)
), units AS (
    SELECT year, unit, COUNT(*) AS reports, CAST(SUM(weight) AS BIGINT) AS observed, SUM(mean) AS expected, SUM(variance) AS variance
    FROM judged GROUP BY year, unit
), z AS (
    SELECT *, CASE WHEN variance > 0 THEN ROUND((observed - expected) / SQRT(variance), 6) END AS z_score FROM units
)
SELECT year, unit, reports, observed, expected, observed / expected AS ratio, ROUND(observed - expected, 6) AS excess, z_score,
       CASE WHEN z_score > 2 THEN 'OUTSIDE TOLERANCE' WHEN z_score > 1.4 THEN 'MARGINAL VARIANCE' ELSE 'WITHIN TOLERANCE' END AS status
FROM z
