-- request_dashboards: the control series of every valid request, recomputed over its own reports (DuckDB dialect).
WITH s AS (
    SELECT unit, CAST(occurred_at AS DATE) AS day,
           CASE WHEN harm_level IN ('A', 'B', 'C', 'D', 'E', 'F', 'G', 'H', 'I') THEN ASCII(harm_level) - 64 END AS level
    FROM incidents
), req AS (
    SELECT request_id, unit AS scope_unit, period_start, period_end, kinetic_window AS w,
           CASE tolerance_mode WHEN 'Zero Tolerance (1σ)' THEN 1 WHEN 'Standard (2σ)' THEN 2 WHEN 'Critical Only (3σ)' THEN 3 END AS k
    FROM brief_requests
), num AS (
    SELECT r.request_id, r.w, r.k, s.day, COALESCE(SUM(level * level), 0) AS score, ROW_NUMBER() OVER (PARTITION BY r.request_id ORDER BY s.day) AS n
    FROM req r JOIN s ON (r.scope_unit IS NULL OR s.unit = r.scope_unit) AND s.day >= COALESCE(r.period_start, s.day) AND s.day <= COALESCE(r.period_end, s.day)
    WHERE r.w >= 1 AND r.k IS NOT NULL GROUP BY r.request_id, r.w, r.k, s.day
), sm AS (
    SELECT a.request_id, a.n, a.w, AVG(b.score) AS smooth
    FROM num a JOIN num b ON b.request_id = a.request_id AND b.n BETWEEN a.n - a.w // 2 AND a.n + (a.w - 1) // 2 GROUP BY a.request_id, a.n, a.w
), acc AS (
    SELECT a.request_id, a.n, ((a.smooth - b.smooth) / a.w - (b.smooth - c.smooth) / a.w) / a.w AS acceleration
    FROM sm a JOIN sm b ON b.request_id = a.request_id AND b.n = a.n - a.w JOIN sm c ON c.request_id = a.request_id AND c.n = a.n - 2 * a.w
)
SELECT num.request_id, num.day, CAST(num.score AS BIGINT) AS weighted_score, sm.smooth, acc.acceleration,
       AVG(num.score) OVER (PARTITION BY num.request_id) + num.k * STDDEV_SAMP(num.score) OVER (PARTITION BY num.request_id) AS ucl
FROM num JOIN sm ON sm.request_id = num.request_id AND sm.n = num.n LEFT JOIN acc ON acc.request_id = num.request_id AND acc.n = num.n
