-- harm_label: reference query over the incidents tables (DuckDB dialect).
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
)
SELECT incident_id, raw_level, CASE raw_level WHEN 1 THEN 'No Harm / Near Miss' WHEN 2 THEN 'Minimal Harm' WHEN 3 THEN 'Low Harm'
                WHEN 4 THEN 'Moderate Harm' WHEN 5 THEN 'Significant Harm' WHEN 6 THEN 'Severe Harm'
                WHEN 7 THEN 'Life-Threatening Harm' WHEN 8 THEN 'Death / Sentinel Event' WHEN 9 THEN 'Catastrophic Harm'
                ELSE 'Unknown' END AS harm_label FROM s
