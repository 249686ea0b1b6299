-- reporting_lag_by_unit: reference query over the incidents tables (DuckDB dialect).
WITH lags AS (
    SELECT unit, CAST(floor(date_diff('second', occurred_at, reported_at) / 86400.0) AS INTEGER) AS lag_days
    FROM incidents WHERE unit IS NOT NULL
), ranked AS (
    SELECT unit, lag_days, ROW_NUMBER() OVER (PARTITION BY unit ORDER BY lag_days) AS k, COUNT(*) OVER (PARTITION BY unit) AS n
    FROM lags
)
SELECT unit, CAST(MAX(n) AS BIGINT) AS reports,
       CAST(SUM(CASE WHEN lag_days > 30 THEN 1 ELSE 0 END) AS BIGINT) AS late_reports,
       MIN(CASE WHEN k >= 0.5 * n THEN lag_days END) AS median_lag_days,
       MIN(CASE WHEN k >= 0.9 * n THEN lag_days END) AS p90_lag_days,
       MAX(lag_days) AS max_lag_days
FROM ranked GROUP BY unit
