-- status_directive: reference query over the incidents tables (DuckDB dialect).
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
), daily AS (
    SELECT day, CAST(COALESCE(SUM(weighted_score), 0) AS BIGINT) AS weighted_score, AVG(raw_level) AS raw_level
    FROM s GROUP BY day
), sm AS (
    SELECT day, weighted_score, raw_level,
           AVG(weighted_score) OVER (ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS smooth
    FROM daily
), v AS (
    SELECT *, (smooth - LAG(smooth, 7) OVER (ORDER BY day)) / 7.0 AS velocity FROM sm
), series AS (
    SELECT day, weighted_score, raw_level, smooth, velocity,
           (velocity - LAG(velocity, 7) OVER (ORDER BY day)) / 7.0 AS acceleration,
           AVG(weighted_score) OVER () AS mean_val,
           STDDEV_SAMP(weighted_score) OVER () AS std_val,
           AVG(weighted_score) OVER () + 2 * STDDEV_SAMP(weighted_score) OVER () AS ucl
    FROM v
), z AS (SELECT day, CASE WHEN std_val <> 0 THEN (weighted_score - mean_val) / std_val END AS z_score FROM series),
st AS (SELECT day, CASE WHEN ROUND(z_score, 9) > ROUND(2::DOUBLE, 9) THEN 'OUTSIDE TOLERANCE'
                WHEN ROUND(z_score, 9) > ROUND(2 * 0.7, 9) THEN 'MARGINAL VARIANCE'
                ELSE 'WITHIN TOLERANCE' END AS status FROM z)
SELECT day, status,
       CASE status WHEN 'OUTSIDE TOLERANCE' THEN 'ALERT' WHEN 'MARGINAL VARIANCE' THEN 'WATCH' WHEN 'WITHIN TOLERANCE' THEN 'STABLE' END AS action,
       CASE status WHEN 'OUTSIDE TOLERANCE' THEN '#FF3B30' WHEN 'MARGINAL VARIANCE' THEN '#FF9500'
                WHEN 'WITHIN TOLERANCE' THEN '#28A745' WHEN 'NO DATA' THEN '#86868B' END AS color,
       CASE WHEN status = 'OUTSIDE TOLERANCE' THEN 'ALERT: today''s total lies above the control limit (' || '95%' || '). Ask the named hotspot for its open reports today.'
                WHEN status = 'MARGINAL VARIANCE' THEN 'WATCH: totals have used up most of the allowed spread. Look at the next daily figure before acting.'
                WHEN status = 'WITHIN TOLERANCE' THEN 'STABLE: no unusual total. Nothing to do.'
                ELSE 'NO DATA: too few reporting days for a verdict. Choose a longer period.' END AS prompt
FROM st
