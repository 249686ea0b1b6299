-- unit_control_series: reference query over the incidents tables (DuckDB dialect).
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
), udaily AS (
    SELECT unit, day, CAST(COALESCE(SUM(weighted_score), 0) AS BIGINT) AS weighted_score, AVG(raw_level) AS raw_level
    FROM s WHERE unit IS NOT NULL GROUP BY unit, day
), sm AS (
    SELECT unit, day, weighted_score, raw_level,
           AVG(weighted_score) OVER (PARTITION BY unit ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS smooth
    FROM udaily
), v AS (
    SELECT *, (smooth - LAG(smooth, 7) OVER (PARTITION BY unit ORDER BY day)) / 7.0 AS velocity FROM sm
), series AS (
    SELECT unit, day, weighted_score, raw_level, smooth, velocity,
           (velocity - LAG(velocity, 7) OVER (PARTITION BY unit ORDER BY day)) / 7.0 AS acceleration,
           AVG(weighted_score) OVER (PARTITION BY unit ) AS mean_val,
           STDDEV_SAMP(weighted_score) OVER (PARTITION BY unit ) AS std_val,
           AVG(weighted_score) OVER (PARTITION BY unit ) + 2 * STDDEV_SAMP(weighted_score) OVER (PARTITION BY unit ) AS ucl
    FROM v
)
SELECT unit, day, weighted_score, raw_level, smooth, velocity, acceleration, mean_val, std_val, ucl FROM series
