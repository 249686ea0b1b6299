-- acceleration_smoothed: reference query over the incidents tables (DuckDB dialect).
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
           AVG(weighted_score) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING) AS smooth
    FROM daily
), v AS (
    SELECT *, (smooth - LAG(smooth, 15) OVER (ORDER BY day)) / 15.0 AS velocity FROM sm
), series AS (
    SELECT day, weighted_score, raw_level, smooth, velocity,
           (velocity - LAG(velocity, 15) OVER (ORDER BY day)) / 15.0 AS acceleration,
           AVG(weighted_score) OVER () AS mean_val,
           STDDEV_SAMP(weighted_score) OVER () AS std_val,
           AVG(weighted_score) OVER () + 2 * STDDEV_SAMP(weighted_score) OVER () AS ucl
    FROM v
)
SELECT day, velocity, acceleration FROM series
