-- verdict_replay: every evening's verdict, recomputed from the reports known then (DuckDB dialect).
WITH s AS (
    SELECT CAST(occurred_at AS DATE) AS day, CAST(reported_at AS DATE) AS report_day,
           CASE WHEN harm_level IN ('A', 'B', 'C', 'D', 'E', 'F', 'G', 'H', 'I') THEN ASCII(harm_level) - 64 END AS level
    FROM incidents
), known AS (
    SELECT r.report_day, s.day, COALESCE(SUM(s.level * s.level), 0) AS score, COUNT(s.level) AS grades
    FROM (SELECT DISTINCT report_day FROM s) r JOIN s ON s.report_day <= r.report_day
    GROUP BY r.report_day, s.day
), numbered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY report_day ORDER BY day) AS n,
           AVG(score) OVER (PARTITION BY report_day) AS mean_val, STDDEV_SAMP(score) OVER (PARTITION BY report_day) AS std_val
    FROM known
), shown AS (
    SELECT * FROM numbered WHERE n > 14 AND grades > 0
    QUALIFY ROW_NUMBER() OVER (PARTITION BY report_day ORDER BY day DESC) = 1
), final AS (
    SELECT day, COALESCE(SUM(level * level), 0) AS score FROM s GROUP BY day
), settled AS (
    SELECT f.day, f.score, (f.score - AVG(e.score)) / NULLIF(STDDEV_SAMP(e.score), 0) AS z
    FROM final f JOIN final e ON e.day <= f.day GROUP BY f.day, f.score HAVING COUNT(*) > 1
), judged AS (
    SELECT r.report_day, v.day AS latest_date, CAST(v.score AS BIGINT) AS weighted_score,
           CASE WHEN v.day IS NULL THEN 0.0 ELSE (v.score - v.mean_val) / NULLIF(v.std_val, 0) END AS z_score,
           CAST(f.score AS BIGINT) AS settled_score, f.z AS settled_z_score
    FROM (SELECT DISTINCT report_day FROM s) r LEFT JOIN shown v USING (report_day) LEFT JOIN settled f ON f.day = v.day
), labelled AS (
    SELECT *,
           CASE WHEN latest_date IS NULL THEN 'NO DATA' WHEN ROUND(z_score, 9) > 2 THEN 'OUTSIDE TOLERANCE'
                WHEN ROUND(z_score, 9) > 1.4 THEN 'MARGINAL VARIANCE' ELSE 'WITHIN TOLERANCE' END AS status,
           CASE WHEN latest_date IS NULL THEN NULL WHEN ROUND(settled_z_score, 9) > 2 THEN 'OUTSIDE TOLERANCE'
                WHEN ROUND(settled_z_score, 9) > 1.4 THEN 'MARGINAL VARIANCE' ELSE 'WITHIN TOLERANCE' END AS settled_status
    FROM judged
)
SELECT report_day, latest_date, weighted_score, z_score, status, settled_score, settled_z_score, settled_status, settled_status <> status AS changed
FROM labelled
