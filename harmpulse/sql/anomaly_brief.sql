-- anomaly_brief: reference query over the incidents tables (DuckDB dialect).
WITH scored AS (
    SELECT incident_id, occurred_at, reported_at, unit, category, harm_level,
           CAST(occurred_at AS DATE) AS day,
           CASE harm_level WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 WHEN 'E' THEN 5
                           WHEN 'F' THEN 6 WHEN 'G' THEN 7 WHEN 'H' THEN 8 WHEN 'I' THEN 9 END AS raw_level,
           (CASE harm_level WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 WHEN 'E' THEN 5
                            WHEN 'F' THEN 6 WHEN 'G' THEN 7 WHEN 'H' THEN 8 WHEN 'I' THEN 9 END) ** 2 AS weighted_score_d
    FROM incidents
    WHERE unit = 'Emergency Dept' AND occurred_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
), s AS (
    SELECT * EXCLUDE (weighted_score_d), CAST(weighted_score_d AS INTEGER) AS weighted_score FROM scored
), ud AS (
    SELECT day, unit, CAST(COALESCE(SUM(raw_level), 0) AS BIGINT) AS total_rpn FROM s WHERE unit IS NOT NULL GROUP BY day, unit
), med AS (
    SELECT unit, day, total_rpn,
           CASE WHEN COUNT(*) OVER (PARTITION BY unit ORDER BY day ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) = 15
                THEN QUANTILE_CONT(total_rpn, 0.5) OVER (PARTITION BY unit ORDER BY day ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) END AS rpn_smooth
    FROM ud
), vel AS (
    SELECT *, (rpn_smooth - LAG(rpn_smooth, 15) OVER (PARTITION BY unit ORDER BY day)) / 15.0 AS velocity FROM med
), panel_all AS (
    SELECT unit, day, total_rpn, rpn_smooth, velocity,
           (velocity - LAG(velocity, 15) OVER (PARTITION BY unit ORDER BY day)) / 15.0 AS acceleration
    FROM vel
), panel AS (SELECT * FROM panel_all WHERE acceleration IS NOT NULL), lpairs AS (
    SELECT unit, category, COALESCE(SUM(raw_level), 0) AS total FROM s WHERE unit IS NOT NULL AND category IS NOT NULL GROUP BY unit, category
), lhot AS (SELECT unit AS hotspot_unit, category AS hotspot_category FROM lpairs ORDER BY total DESC, unit, category LIMIT 1), band AS (
    SELECT AVG(acceleration) AS accel_mean, STDDEV_SAMP(acceleration) AS accel_std FROM panel
)
SELECT r.day AS latest_date, r.total_rpn, r.rpn_smooth, r.acceleration,
       CASE WHEN ROUND(r.acceleration, 9) > 0 THEN '↑' ELSE '↓' END AS direction, ABS(r.acceleration) AS magnitude,
       CASE WHEN ROUND(r.acceleration, 9) > 0.4 THEN 'CRITICAL ACCELERATION '
                WHEN ROUND(r.acceleration, 9) > 0 THEN 'GAINING MOMENTUM '
                ELSE 'STABLE / DECELERATING ' END AS headline, band.accel_mean, band.accel_std,
       band.accel_mean - 2 * band.accel_std AS lower, band.accel_mean + 2 * band.accel_std AS upper,
       COALESCE(ROUND(ABS(r.acceleration), 9) > ROUND(band.accel_mean + 2 * band.accel_std, 9), FALSE) AS is_anomaly,
       COALESCE(lhot.hotspot_unit, 'N/A') AS hotspot_unit, COALESCE(lhot.hotspot_category, 'N/A') AS hotspot_category
FROM (SELECT * FROM panel ORDER BY day DESC LIMIT 1) r CROSS JOIN band LEFT JOIN lhot ON TRUE
