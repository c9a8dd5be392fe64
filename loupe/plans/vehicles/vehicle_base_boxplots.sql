-- DuckDB: box-plot numbers of the base fleet.
WITH numbers AS (
    SELECT feature, v
    FROM vehicles UNPIVOT (v FOR feature IN (displacement, horsepower, weight, acceleration))
    WHERE isfinite(v) AND cohort = 'base'
),
fences AS (
    SELECT
        feature,
        quantile_cont(v, 0.25) AS q1,
        quantile_cont(v, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM numbers
    GROUP BY feature
),
boxes AS (
    SELECT
        feature,
        count(*) AS n,
        q1,
        median(v) AS median,
        q3,
        least(q1, min(v) FILTER (v >= lower_fence - 1e-9)) AS whisker_low,
        greatest(q3, max(v) FILTER (v <= upper_fence + 1e-9)) AS whisker_high
    FROM numbers JOIN fences USING (feature)
    GROUP BY feature, q1, q3
)
SELECT boxes.*, count(*) FILTER (v < whisker_low) AS below, count(*) FILTER (v > whisker_high) AS above
FROM boxes JOIN numbers USING (feature)
GROUP BY ALL
