-- monthly_board_report: every month of every scope, with the change split into volume and severity (DuckDB dialect).
WITH s AS (
    SELECT CAST(date_trunc('month', occurred_at) AS DATE) AS month, unit, category,
           CASE WHEN harm_level IN ('A', 'B', 'C', 'D', 'E', 'F', 'G', 'H', 'I') THEN ASCII(harm_level) - 64 END AS level
    FROM incidents
), scoped AS (
    SELECT 'Whole Hospital' AS scope, NULL AS unit, month, category, level FROM s
    UNION ALL
    SELECT 'Single Unit', unit, month, category, level FROM s WHERE unit IS NOT NULL
), months AS (
    SELECT CAST(UNNEST(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM s
), grid AS (
    SELECT * FROM (SELECT DISTINCT scope, unit FROM scoped) CROSS JOIN months
), totals AS (
    SELECT g.month, g.scope, g.unit, COUNT(level) AS reports, COUNT(*) FILTER (level >= 8) AS sentinel_reports,
           CAST(COALESCE(SUM(level * level), 0) AS BIGINT) AS weighted_score
    FROM grid g LEFT JOIN scoped s ON s.scope = g.scope AND s.unit IS NOT DISTINCT FROM g.unit AND s.month = g.month
    GROUP BY ALL
), pairs AS (
    SELECT g.month, g.scope, g.unit, c.category, COALESCE(SUM(level * level), 0) AS score
    FROM grid g CROSS JOIN (SELECT DISTINCT category FROM s WHERE category IS NOT NULL) c
    LEFT JOIN scoped s ON s.scope = g.scope AND s.unit IS NOT DISTINCT FROM g.unit AND s.month = g.month AND s.category = c.category
    GROUP BY ALL
), rises AS (
    SELECT *, score - LAG(score) OVER (PARTITION BY scope, unit, category ORDER BY month) AS rise FROM pairs
), risers AS (
    SELECT month, scope, unit, FIRST(category ORDER BY rise DESC, category) AS riser FROM rises WHERE rise > 0 GROUP BY ALL
), changes AS (
    SELECT *, weighted_score - LAG(weighted_score) OVER w AS change, LAG(reports) OVER w AS r0, LAG(weighted_score) OVER w AS s0
    FROM totals WINDOW w AS (PARTITION BY scope, unit ORDER BY month)
), effects AS (
    SELECT *, CASE WHEN r0 = 0 THEN CAST(change AS DOUBLE) ELSE (reports - r0) * (s0 / r0) END AS volume FROM changes
)
SELECT e.month, e.scope, e.unit, reports, sentinel_reports, weighted_score, change,
       ROUND(volume, 6) AS volume_effect, ROUND(change - volume, 6) AS severity_effect,
       CASE WHEN change IS NOT NULL THEN COALESCE(riser, 'N/A') END AS main_riser
FROM effects e LEFT JOIN risers r ON r.month = e.month AND r.scope = e.scope AND r.unit IS NOT DISTINCT FROM e.unit
