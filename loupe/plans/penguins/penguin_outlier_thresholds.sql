-- DuckDB: the fences and flag counts per species and measurement.
WITH measured AS (
    SELECT * FROM penguins WHERE isfinite(bill_length_mm + bill_depth_mm + flipper_length_mm + body_mass_g)
),
numbers AS (
    UNPIVOT measured ON bill_length_mm, bill_depth_mm, flipper_length_mm, body_mass_g INTO NAME measurement VALUE v
),
fences AS (
    SELECT
        species, measurement,
        quantile_cont(v, 0.25) AS q1,
        quantile_cont(v, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM numbers
    GROUP BY species, measurement
)
SELECT
    species,
    measurement,
    lower_fence,
    upper_fence,
    count(*) FILTER (v < lower_fence - 1e-9 OR v > upper_fence + 1e-9) AS flagged
FROM numbers JOIN fences USING (species, measurement)
GROUP BY ALL
