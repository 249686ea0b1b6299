-- early_warning_backtest: judged panel rows and whether a sentinel report follows within a week (DuckDB dialect).
WITH s AS (
    SELECT *, CAST(occurred_at AS DATE) AS day,
           CASE WHEN harm_level IN ('A', 'B', 'C', 'D', 'E', 'F', 'G', 'H', 'I') THEN ASCII(harm_level) - 64 END AS level
    FROM incidents
), ud AS (
    SELECT unit, day, CAST(COALESCE(SUM(level), 0) AS BIGINT) AS total_rpn FROM s WHERE unit IS NOT NULL GROUP BY unit, day
), med AS (
    SELECT *, CASE WHEN COUNT(*) OVER last7 = 7 THEN QUANTILE_CONT(total_rpn, 0.5) OVER last7 END AS rpn_smooth
    FROM ud WINDOW last7 AS (PARTITION BY unit ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
), vel AS (
    SELECT *, (rpn_smooth - LAG(rpn_smooth, 7) OVER (PARTITION BY unit ORDER BY day)) / 7.0 AS velocity FROM med
), acc AS (
    SELECT *, (velocity - LAG(velocity, 7) OVER (PARTITION BY unit ORDER BY day)) / 7.0 AS acceleration FROM vel
), panel AS (SELECT * FROM acc WHERE acceleration IS NOT NULL)
, judged AS (
    SELECT unit, CASE WHEN ROUND(acceleration, 9) > 0.4 THEN 'CRITICAL ACCELERATION' WHEN ROUND(acceleration, 9) > 0 THEN 'GAINING MOMENTUM' ELSE 'STABLE' END AS tier,
           EXISTS (SELECT 1 FROM s WHERE s.unit = p.unit AND s.level >= 8 AND s.day BETWEEN p.day + 1 AND p.day + 7) AS followed
    FROM panel p WHERE day <= (SELECT MAX(day) FROM s) - 7
), units AS (SELECT unit, AVG(followed::INT) AS base_rate FROM judged GROUP BY unit)
SELECT unit, tier, COUNT(*) AS panel_days, COUNT(*) FILTER (followed) AS followed_days, AVG(followed::INT) AS hit_rate, base_rate, AVG(followed::INT) / NULLIF(base_rate, 0) AS lift
FROM judged JOIN units USING (unit) GROUP BY unit, tier, base_rate
