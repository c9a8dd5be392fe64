-- DuckDB: each species' mean mass over available and over complete records.
WITH records AS (
    SELECT * REPLACE (
        if(isfinite(bill_length_mm), bill_length_mm, NULL) AS bill_length_mm,
        if(isfinite(bill_depth_mm), bill_depth_mm, NULL) AS bill_depth_mm,
        if(isfinite(flipper_length_mm), flipper_length_mm, NULL) AS flipper_length_mm,
        if(isfinite(body_mass_g), body_mass_g, NULL) AS body_mass_g
    )
    FROM penguins
),
checked AS (
    SELECT
        *,
        bill_length_mm + bill_depth_mm + flipper_length_mm + body_mass_g + survey_year IS NOT NULL
            AND island || sex IS NOT NULL AS complete
    FROM records
    WHERE species IS NOT NULL
)
SELECT
    species,
    count(*) AS n,
    count(*) FILTER (NOT complete) AS incomplete,
    avg(body_mass_g) AS available_mean,
    avg(body_mass_g) FILTER (complete) AS complete_mean,
    complete_mean - available_mean AS change
FROM checked
GROUP BY species
