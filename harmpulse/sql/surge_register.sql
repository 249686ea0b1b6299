-- surge_register: runs of accelerating panel rows, and the reports between their first and last day (DuckDB dialect).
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
, numbered AS (
    SELECT *, ROUND(acceleration, 9) > 0 AS rising, ROW_NUMBER() OVER (PARTITION BY unit ORDER BY day) AS n FROM panel
), runs AS (
    SELECT *, n - ROW_NUMBER() OVER (PARTITION BY unit ORDER BY day) AS run FROM numbered WHERE rising
), surges AS (
    SELECT unit, run, MIN(day) AS start_day, MAX(day) AS end_day, COUNT(*) AS panel_days, CAST(SUM(total_rpn) AS BIGINT) AS total_rpn,
           FIRST(day ORDER BY ROUND(acceleration, 9) DESC, day) AS peak_day, FIRST(acceleration ORDER BY ROUND(acceleration, 9) DESC, day) AS peak_acceleration
    FROM runs GROUP BY unit, run
), inside AS (
    SELECT u.unit, u.run, s.category, COALESCE(SUM(s.level), 0) AS rpn, COUNT(*) FILTER (s.level >= 8) AS sentinels
    FROM surges u JOIN s ON s.unit = u.unit AND s.day BETWEEN u.start_day AND u.end_day GROUP BY u.unit, u.run, s.category
), drivers AS (
    SELECT unit, run, FIRST(category ORDER BY rpn DESC, category) FILTER (category IS NOT NULL) AS driver, CAST(SUM(sentinels) AS BIGINT) AS sentinel_reports
    FROM inside GROUP BY unit, run
)
SELECT unit, start_day, end_day, panel_days, total_rpn, peak_day, peak_acceleration,
       CASE WHEN ROUND(peak_acceleration, 9) > 0.4 THEN 'CRITICAL ACCELERATION' ELSE 'GAINING MOMENTUM' END AS tier,
       end_day = (SELECT MAX(p.day) FROM panel p WHERE p.unit = u.unit) AS running, COALESCE(driver, 'N/A') AS primary_driver, sentinel_reports
FROM surges u JOIN drivers USING (unit, run)
