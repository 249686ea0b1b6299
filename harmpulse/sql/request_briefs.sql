-- request_briefs: reference query over the incidents tables (DuckDB dialect).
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
), req AS (
    SELECT request_id, unit AS scope_unit, period_start, period_end, kinetic_window AS w,
           CASE tolerance_mode WHEN 'Zero Tolerance (1σ)' THEN 1 WHEN 'Standard (2σ)' THEN 2 WHEN 'Critical Only (3σ)' THEN 3 END AS k
    FROM brief_requests
), valid AS (
    SELECT * FROM req WHERE w IS NOT NULL AND w >= 1 AND k IS NOT NULL
), kept AS (
    SELECT v.request_id, s.*
    FROM valid v JOIN s
      ON (v.scope_unit IS NULL OR s.unit = v.scope_unit)
     AND (v.period_start IS NULL OR s.day >= v.period_start)
     AND (v.period_end IS NULL OR s.day <= v.period_end)
), daily AS (
    SELECT request_id, day, COALESCE(SUM(weighted_score), 0) AS ws, AVG(raw_level) AS lvl FROM kept GROUP BY request_id, day
), num AS (
    SELECT d.*, v.w, v.k, ROW_NUMBER() OVER (PARTITION BY d.request_id ORDER BY d.day) AS rn,
           AVG(d.ws) OVER (PARTITION BY d.request_id) AS mean_val, STDDEV_SAMP(d.ws) OVER (PARTITION BY d.request_id) AS std_val
    FROM daily d JOIN valid v USING (request_id)
), sm AS (
    SELECT a.request_id, a.rn, AVG(b.ws) AS smooth
    FROM num a JOIN num b ON a.request_id = b.request_id AND b.rn BETWEEN a.rn - a.w // 2 AND a.rn + (a.w - 1) // 2
    GROUP BY a.request_id, a.rn
), vel AS (
    SELECT x.request_id, x.rn, (x.smooth - y.smooth) / n.w AS velocity
    FROM sm x JOIN num n ON n.request_id = x.request_id AND n.rn = x.rn
    JOIN sm y ON y.request_id = x.request_id AND y.rn = x.rn - n.w
), acc AS (
    SELECT x.request_id, x.rn, (x.velocity - y.velocity) / n.w AS acceleration
    FROM vel x JOIN num n ON n.request_id = x.request_id AND n.rn = x.rn
    JOIN vel y ON y.request_id = x.request_id AND y.rn = x.rn - n.w
), complete AS (
    SELECT n.request_id, n.day, n.ws, n.mean_val, n.std_val, n.k, acc.acceleration,
           ROW_NUMBER() OVER (PARTITION BY n.request_id ORDER BY n.day DESC) AS pick
    FROM num n JOIN acc ON acc.request_id = n.request_id AND acc.rn = n.rn
    WHERE n.lvl IS NOT NULL
), latest AS (SELECT * FROM complete WHERE pick = 1),
pairs AS (
    SELECT request_id, unit, category, COALESCE(SUM(weighted_score), 0) AS total
    FROM kept WHERE unit IS NOT NULL AND category IS NOT NULL GROUP BY request_id, unit, category
), hot AS (
    SELECT request_id, unit, category, ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY total DESC, unit, category) AS rn FROM pairs
), answered AS (
    SELECT v.request_id, l.day AS latest_date, CAST(l.ws AS BIGINT) AS weighted_score,
           CASE WHEN l.day IS NULL THEN 0.0 WHEN l.std_val <> 0 THEN (l.ws - l.mean_val) / l.std_val END AS z_score,
           v.k, l.acceleration, h.unit AS hunit, h.category AS hcat
    FROM valid v LEFT JOIN latest l USING (request_id)
    LEFT JOIN hot h ON h.request_id = v.request_id AND h.rn = 1
)
SELECT r.request_id, a.latest_date, a.weighted_score, a.z_score,
       CASE WHEN a.request_id IS NULL THEN 'INVALID REQUEST' WHEN a.latest_date IS NULL THEN 'NO DATA'
            ELSE CASE WHEN ROUND(a.z_score, 9) > ROUND(a.k::DOUBLE, 9) THEN 'OUTSIDE TOLERANCE'
                WHEN ROUND(a.z_score, 9) > ROUND(a.k * 0.7, 9) THEN 'MARGINAL VARIANCE'
                ELSE 'WITHIN TOLERANCE' END END AS status,
       CASE WHEN a.request_id IS NULL THEN NULL WHEN a.latest_date IS NULL THEN 'N/A' ELSE CASE a.k WHEN 1 THEN '68%' WHEN 2 THEN '95%' WHEN 3 THEN '99.7%' ELSE '95%' END END AS confidence,
       a.acceleration,
       CASE WHEN a.request_id IS NULL THEN NULL WHEN a.latest_date IS NULL THEN 'N/A' ELSE CASE WHEN a.acceleration IS NULL THEN 'N/A' WHEN ROUND(a.acceleration, 9) > 0.01 THEN 'Increasing'
                WHEN ROUND(a.acceleration, 9) < -0.01 THEN 'Decreasing' ELSE 'Flat' END END AS momentum,
       CASE WHEN a.request_id IS NULL THEN NULL ELSE COALESCE(a.hunit, 'N/A') END AS hotspot_unit,
       CASE WHEN a.request_id IS NULL THEN NULL ELSE COALESCE(a.hcat, 'N/A') END AS hotspot_category
FROM req r LEFT JOIN answered a USING (request_id)
