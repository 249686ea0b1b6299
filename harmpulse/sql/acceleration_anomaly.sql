-- acceleration_anomaly: reference query over the incidents tables (DuckDB dialect).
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
), ud AS (
    SELECT day, unit, CAST(COALESCE(SUM(raw_level), 0) AS BIGINT) AS total_rpn FROM s WHERE unit IS NOT NULL GROUP BY day, unit
), med AS (
    SELECT unit, day, total_rpn,
           CASE WHEN COUNT(*) OVER (PARTITION BY unit ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
                THEN QUANTILE_CONT(total_rpn, 0.5) OVER (PARTITION BY unit ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS rpn_smooth
    FROM ud
), vel AS (
    SELECT *, (rpn_smooth - LAG(rpn_smooth, 7) OVER (PARTITION BY unit ORDER BY day)) / 7.0 AS velocity FROM med
), panel_all AS (
    SELECT unit, day, total_rpn, rpn_smooth, velocity,
           (velocity - LAG(velocity, 7) OVER (PARTITION BY unit ORDER BY day)) / 7.0 AS acceleration
    FROM vel
), panel AS (SELECT * FROM panel_all WHERE acceleration IS NOT NULL), rollup AS (
    SELECT day, CAST(SUM(total_rpn) AS BIGINT) AS total_rpn, SUM(rpn_smooth) AS rpn_smooth, AVG(acceleration) AS acceleration
    FROM panel GROUP BY day
), band AS (SELECT AVG(acceleration) + 2 * STDDEV_SAMP(acceleration) AS upper FROM rollup)
SELECT day, acceleration, upper, COALESCE(ROUND(ABS(acceleration), 9) > ROUND(upper, 9), FALSE) AS is_anomaly
FROM rollup, band
