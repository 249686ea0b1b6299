-- upper_control_limit: reference query over the incidents tables (DuckDB dialect).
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
), b AS (SELECT AVG(weighted_score) AS m, STDDEV_SAMP(weighted_score) AS sd FROM daily)
SELECT CAST(k AS INTEGER) AS k, mode, m + k * sd AS ucl
FROM b, (VALUES (1, 'Zero Tolerance (1σ)'), (2, 'Standard (2σ)'), (3, 'Critical Only (3σ)')) AS modes(k, mode)
