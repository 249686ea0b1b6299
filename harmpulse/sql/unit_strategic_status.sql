-- unit_strategic_status: reference query over the incidents tables (DuckDB dialect).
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
), lastc AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY unit ORDER BY day DESC) AS rn FROM series WHERE weighted_score IS NOT NULL AND raw_level IS NOT NULL AND smooth IS NOT NULL AND velocity IS NOT NULL AND acceleration IS NOT NULL
    ) t WHERE rn = 1
), base AS (
    SELECT unit, MAX(mean_val) AS mean_val, MAX(std_val) AS std_val, MAX(ucl) AS ucl FROM series GROUP BY unit
), vv AS (
    SELECT base.unit, lastc.day AS latest_date, lastc.weighted_score, lastc.acceleration, lastc.raw_level,
           base.mean_val, base.std_val, base.ucl,
           CASE WHEN lastc.day IS NULL THEN 0.0
                WHEN lastc.std_val <> 0 THEN (lastc.weighted_score - lastc.mean_val) / lastc.std_val END AS z_score
    FROM base LEFT JOIN lastc ON lastc.unit = base.unit
), verdict AS (
    SELECT *, CASE WHEN latest_date IS NULL THEN 'NO DATA' ELSE CASE WHEN ROUND(z_score, 9) > ROUND(2::DOUBLE, 9) THEN 'OUTSIDE TOLERANCE'
                WHEN ROUND(z_score, 9) > ROUND(2 * 0.7, 9) THEN 'MARGINAL VARIANCE'
                ELSE 'WITHIN TOLERANCE' END END AS status,
              CASE WHEN latest_date IS NULL THEN 'N/A' ELSE CASE 2 WHEN 1 THEN '68%' WHEN 2 THEN '95%' WHEN 3 THEN '99.7%' ELSE '95%' END END AS confidence
    FROM vv
)
SELECT unit, latest_date, weighted_score, acceleration, z_score, status, confidence,
       CASE status WHEN 'OUTSIDE TOLERANCE' THEN '#FF3B30' WHEN 'MARGINAL VARIANCE' THEN '#FF9500'
                WHEN 'WITHIN TOLERANCE' THEN '#28A745' WHEN 'NO DATA' THEN '#86868B' END AS color, CASE WHEN status = 'OUTSIDE TOLERANCE' THEN 'ALERT: today''s total lies above the control limit (' || confidence || '). Ask the named hotspot for its open reports today.'
                WHEN status = 'MARGINAL VARIANCE' THEN 'WATCH: totals have used up most of the allowed spread. Look at the next daily figure before acting.'
                WHEN status = 'WITHIN TOLERANCE' THEN 'STABLE: no unusual total. Nothing to do.'
                ELSE 'NO DATA: too few reporting days for a verdict. Choose a longer period.' END AS prompt FROM verdict
