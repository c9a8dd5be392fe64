-- DuckDB: box-plot numbers of body mass by species and sex.
WITH numbers AS (
    SELECT species, sex, body_mass_g AS v FROM penguins WHERE isfinite(body_mass_g)
),
fences AS (
    SELECT
        species, sex,
        quantile_cont(v, 0.25) AS q1,
        quantile_cont(v, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM numbers
    GROUP BY species, sex
),
boxes AS (
    SELECT
        species, sex,
        count(*) AS n,
        q1,
        median(v) AS median,
        q3,
        least(q1, min(v) FILTER (v >= lower_fence - 1e-9)) AS whisker_low,
        greatest(q3, max(v) FILTER (v <= upper_fence + 1e-9)) AS whisker_high
    FROM numbers JOIN fences USING (species, sex)
    GROUP BY species, sex, q1, q3
)
SELECT boxes.*, count(*) FILTER (v < whisker_low) AS below, count(*) FILTER (v > whisker_high) AS above
FROM boxes JOIN numbers USING (species, sex)
GROUP BY ALL
