-- DuckDB: body mass by species, by sex and by year.
WITH masses AS (
    SELECT
        species,
        body_mass_g AS v,
        unnest(['species', 'sex', 'year']) AS breakdown,
        unnest(['all', sex, survey_year::VARCHAR]) AS level
    FROM penguins
    WHERE species IS NOT NULL AND isfinite(body_mass_g)
)
SELECT
    breakdown,
    species,
    level,
    count(*) AS n,
    avg(v) AS mean,
    median(v) AS median,
    stddev_samp(v) AS std,
    min(v) AS minimum,
    max(v) AS maximum
FROM masses
WHERE level IS NOT NULL
GROUP BY ALL
