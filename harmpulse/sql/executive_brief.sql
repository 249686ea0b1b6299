-- executive_brief: reference query over the incidents tables (DuckDB dialect).
WITH scored AS (
    SELECT incident_id, occurred_at, reported_at, unit, category, harm_level,
           CAST(occurred_at AS DATE) AS day,
           CASE harm_level WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 WHEN 'E' THEN 5
                           WHEN 'F' THEN 6 WHEN 'G' THEN 7 WHEN 'H' THEN 8 WHEN 'I' THEN 9 END AS raw_level,
           (CASE harm_level WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 WHEN 'E' THEN 5
                            WHEN 'F' THEN 6 WHEN 'G' THEN 7 WHEN 'H' THEN 8 WHEN 'I' THEN 9 END) ** 2 AS weighted_score_d
    FROM incidents
    WHERE unit = 'Emergency Dept' AND CAST(occurred_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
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
           AVG(weighted_score) OVER () + 3 * STDDEV_SAMP(weighted_score) OVER () AS ucl
    FROM v
), lastc AS (
    SELECT * FROM series WHERE weighted_score IS NOT NULL AND raw_level IS NOT NULL AND smooth IS NOT NULL AND velocity IS NOT NULL AND acceleration IS NOT NULL ORDER BY day DESC LIMIT 1
), base AS (
    SELECT MAX(mean_val) AS mean_val, MAX(std_val) AS std_val, MAX(ucl) AS ucl FROM series
), vv AS (
    SELECT lastc.day AS latest_date, lastc.weighted_score, lastc.acceleration, lastc.raw_level,
           base.mean_val, base.std_val, base.ucl,
           CASE WHEN lastc.day IS NULL THEN 0.0
                WHEN lastc.std_val <> 0 THEN (lastc.weighted_score - lastc.mean_val) / lastc.std_val END AS z_score
    FROM base LEFT JOIN lastc ON TRUE
), verdict AS (
    SELECT *, CASE WHEN latest_date IS NULL THEN 'NO DATA' ELSE CASE WHEN ROUND(z_score, 9) > ROUND(3::DOUBLE, 9) THEN 'OUTSIDE TOLERANCE'
                WHEN ROUND(z_score, 9) > ROUND(3 * 0.7, 9) THEN 'MARGINAL VARIANCE'
                ELSE 'WITHIN TOLERANCE' END END AS status,
              CASE WHEN latest_date IS NULL THEN 'N/A' ELSE CASE 3 WHEN 1 THEN '68%' WHEN 2 THEN '95%' WHEN 3 THEN '99.7%' ELSE '95%' END END AS confidence
    FROM vv
), pairs AS (
    SELECT unit, category, SUM(weighted_score) AS total FROM s WHERE unit IS NOT NULL AND category IS NOT NULL GROUP BY unit, category
), hot AS (SELECT unit AS hotspot_unit, category AS hotspot_category FROM pairs ORDER BY COALESCE(total, 0) DESC, unit, category LIMIT 1)
SELECT latest_date, weighted_score, acceleration, mean_val, std_val, ucl, z_score, status, confidence,
       CASE WHEN status = 'NO DATA' THEN 'N/A' ELSE CASE WHEN acceleration IS NULL THEN 'N/A' WHEN ROUND(acceleration, 9) > 0.01 THEN 'Increasing'
                WHEN ROUND(acceleration, 9) < -0.01 THEN 'Decreasing' ELSE 'Flat' END END AS momentum,
       CASE CAST(ROUND_EVEN(raw_level, 0) AS INTEGER) WHEN 1 THEN 'No Harm / Near Miss' WHEN 2 THEN 'Minimal Harm' WHEN 3 THEN 'Low Harm'
                WHEN 4 THEN 'Moderate Harm' WHEN 5 THEN 'Significant Harm' WHEN 6 THEN 'Severe Harm'
                WHEN 7 THEN 'Life-Threatening Harm' WHEN 8 THEN 'Death / Sentinel Event' WHEN 9 THEN 'Catastrophic Harm'
                ELSE 'Unknown' END AS mean_harm_label, COALESCE(hot.hotspot_unit, 'N/A') AS hotspot_unit, COALESCE(hot.hotspot_category, 'N/A') AS hotspot_category
FROM verdict LEFT JOIN hot ON TRUE
