-- deduplicated_daily_totals: reference query over the incidents tables (DuckDB dialect).
WITH once AS (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY incident_id ORDER BY reported_at) AS copy FROM incidents) t WHERE copy = 1
), s AS (
    SELECT CAST(occurred_at AS DATE) AS day,
           CASE harm_level WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 WHEN 'E' THEN 5
                           WHEN 'F' THEN 6 WHEN 'G' THEN 7 WHEN 'H' THEN 8 WHEN 'I' THEN 9 END AS raw_level
    FROM once
)
SELECT day, CAST(COALESCE(SUM(raw_level * raw_level), 0) AS BIGINT) AS weighted_score, AVG(raw_level) AS raw_level FROM s GROUP BY day
