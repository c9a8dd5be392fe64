-- DuckDB: exact statistics of every measurement.
WITH numbers AS (
    SELECT biopsy_id, diagnosis, feature, if(isfinite(v), v, NULL) AS v
    FROM biopsies UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (biopsy_id, diagnosis))))
)
SELECT
    feature,
    count(v) AS n,
    avg(v) AS mean,
    stddev_samp(v) AS std,
    min(v) AS minimum,
    quantile_cont(v, 0.25) AS q1,
    quantile_cont(v, 0.5) AS median,
    quantile_cont(v, 0.75) AS q3,
    max(v) AS maximum,
    q3 - q1 AS iqr
FROM numbers
GROUP BY feature
