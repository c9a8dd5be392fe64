-- DuckDB: rank correlations of the body measurements.
WITH measured AS (
    SELECT * FROM penguins WHERE isfinite(bill_length_mm + bill_depth_mm + flipper_length_mm + body_mass_g)
),
numbers AS (
    UNPIVOT measured ON bill_length_mm, bill_depth_mm, flipper_length_mm, body_mass_g INTO NAME measurement VALUE v
),
ranks AS (
    SELECT
        record_id,
        measurement,
        rank() OVER (PARTITION BY measurement ORDER BY v) + (count(*) OVER (PARTITION BY measurement, v) - 1) / 2 AS v
    FROM numbers
)
SELECT
    a.measurement AS column_a,
    b.measurement AS column_b,
    count(*) AS n,
    CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS rho
FROM ranks a JOIN ranks b USING (record_id)
GROUP BY ALL
