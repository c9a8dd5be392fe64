-- DuckDB: the base fleet's fences and the flags they give.
WITH numbers AS (
    SELECT vehicle_id, cohort = 'base' AS is_base, feature, if(isfinite(v), v, NULL) AS v
    FROM vehicles UNPIVOT INCLUDE NULLS (v FOR feature IN (displacement, horsepower, weight, acceleration))
),
fences AS (
    SELECT
        feature,
        quantile_cont(v, 0.25) AS q1,
        quantile_cont(v, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM numbers
    WHERE is_base
    GROUP BY feature
),
flags AS (
    SELECT *, v < lower_fence - 1e-9 OR v > upper_fence + 1e-9 AS outlier
    FROM numbers LEFT JOIN fences USING (feature)
),
with_any AS (
    SELECT feature, lower_fence, upper_fence, is_base, outlier FROM flags
    UNION ALL
    SELECT 'any', NULL, NULL, is_base, bool_or(outlier) FROM flags GROUP BY vehicle_id, is_base
)
SELECT
    feature,
    lower_fence,
    upper_fence,
    count(*) FILTER (outlier AND is_base) AS base_flagged,
    count(*) FILTER (outlier AND NOT is_base) AS new_flagged,
    count(*) FILTER (outlier) AS total_flagged
FROM with_any
GROUP BY ALL
