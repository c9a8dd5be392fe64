-- DuckDB: correlations with body mass, pooled and per species.
WITH measured AS (
    SELECT species, flipper_length_mm AS flipper, bill_depth_mm AS depth, body_mass_g AS mass
    FROM penguins
    WHERE isfinite(bill_length_mm + bill_depth_mm + flipper_length_mm + body_mass_g)
),
scoped AS (
    SELECT 'pooled' AS scope, * REPLACE ('Pooled' AS species) FROM measured
    UNION ALL
    SELECT 'species', * FROM measured WHERE species IS NOT NULL
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY scope, species ORDER BY flipper)
            + (count(*) OVER (PARTITION BY scope, species, flipper) - 1) / 2 AS x,
        rank() OVER (PARTITION BY scope, species ORDER BY mass)
            + (count(*) OVER (PARTITION BY scope, species, mass) - 1) / 2 AS y
    FROM scoped
)
SELECT
    scope,
    species,
    count(*) AS n,
    CASE WHEN min(flipper) < max(flipper) AND min(mass) < max(mass) THEN corr(flipper, mass) END AS flipper_mass_r,
    CASE WHEN min(depth) < max(depth) AND min(mass) < max(mass) THEN corr(depth, mass) END AS depth_mass_r,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS flipper_mass_rho
FROM ranked
GROUP BY ALL
