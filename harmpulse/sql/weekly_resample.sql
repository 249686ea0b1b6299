-- weekly_resample: reference query over the incidents tables (DuckDB dialect).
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
), wk AS (
    SELECT unit, CAST(day + ((7 - isodow(day)) % 7) * INTERVAL 1 DAY AS DATE) AS week_end, weighted_score
    FROM s WHERE unit IS NOT NULL
), sums AS (
    SELECT unit, week_end, CAST(COALESCE(SUM(weighted_score), 0) AS BIGINT) AS score FROM wk GROUP BY unit, week_end
), weeks AS (
    SELECT CAST(UNNEST(generate_series(MIN(week_end), MAX(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end FROM sums
), units AS (SELECT DISTINCT unit FROM sums)
SELECT u.unit, w.week_end, CAST(COALESCE(sums.score, 0) AS BIGINT) AS score
FROM units u CROSS JOIN weeks w LEFT JOIN sums ON sums.unit = u.unit AND sums.week_end = w.week_end
