-- trend_dashboard: latest figures and band of the hospital's roll-up and of every unit's panel (DuckDB dialect).
WITH s AS (
    SELECT *, CAST(occurred_at AS DATE) AS day,
           CASE WHEN harm_level IN ('A', 'B', 'C', 'D', 'E', 'F', 'G', 'H', 'I') THEN ASCII(harm_level) - 64 END AS level
    FROM incidents WHERE occurred_at BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2027-01-01'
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
, views AS (
    SELECT 'Single Unit' AS scope, unit, day, total_rpn, rpn_smooth, acceleration FROM panel
    UNION ALL
    SELECT 'Whole Hospital', NULL, day, CAST(SUM(total_rpn) AS BIGINT), SUM(rpn_smooth), AVG(acceleration) FROM panel GROUP BY day
), bands AS (
    SELECT scope, unit, AVG(acceleration) AS accel_mean, STDDEV_SAMP(acceleration) AS accel_std FROM views GROUP BY scope, unit
), latest AS (
    SELECT * FROM views QUALIFY ROW_NUMBER() OVER (PARTITION BY scope, unit ORDER BY day DESC) = 1
), pairs AS (
    SELECT unit, category, COALESCE(SUM(level), 0) AS total FROM s WHERE unit IS NOT NULL AND category IS NOT NULL GROUP BY unit, category
), hot AS (
    SELECT 'Single Unit' AS scope, unit AS of_unit, unit, category, total FROM pairs UNION ALL SELECT 'Whole Hospital', NULL, unit, category, total FROM pairs
), top AS (
    SELECT * FROM hot QUALIFY ROW_NUMBER() OVER (PARTITION BY scope, of_unit ORDER BY total DESC, unit, category) = 1
)
SELECT l.scope, l.unit, l.day AS latest_date, l.total_rpn, l.rpn_smooth, l.acceleration,
       CASE WHEN ROUND(l.acceleration, 9) > 0 THEN '↑' ELSE '↓' END AS direction, ABS(l.acceleration) AS magnitude,
       CASE WHEN ROUND(l.acceleration, 9) > 0.4 THEN 'CRITICAL ACCELERATION ' WHEN ROUND(l.acceleration, 9) > 0 THEN 'GAINING MOMENTUM ' ELSE 'STABLE / DECELERATING ' END AS headline,
       accel_mean, accel_std, accel_mean - 2 * accel_std AS lower, accel_mean + 2 * accel_std AS upper,
       COALESCE(ROUND(ABS(l.acceleration), 9) > ROUND(accel_mean + 2 * accel_std, 9), FALSE) AS is_anomaly,
       COALESCE(t.unit, 'N/A') AS hotspot_unit, COALESCE(t.category, 'N/A') AS hotspot_category
FROM latest l JOIN bands b ON b.scope = l.scope AND b.unit IS NOT DISTINCT FROM l.unit
LEFT JOIN top t ON t.scope = l.scope AND t.of_unit IS NOT DISTINCT FROM l.unit
