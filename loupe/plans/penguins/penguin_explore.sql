-- DuckDB: the overview of each listed species' valid records.
WITH records AS (
    SELECT * REPLACE (
        if(isfinite(bill_length_mm), bill_length_mm, NULL) AS bill_length_mm,
        if(isfinite(bill_depth_mm), bill_depth_mm, NULL) AS bill_depth_mm,
        if(isfinite(flipper_length_mm), flipper_length_mm, NULL) AS flipper_length_mm,
        if(isfinite(body_mass_g), body_mass_g, NULL) AS body_mass_g
    )
    FROM penguins
),
valid AS (
    SELECT *
    FROM records
    WHERE island IN (SELECT code FROM code_lists WHERE list_name = 'island')
      AND (sex IS NULL OR sex IN ('female', 'male'))
      AND survey_year BETWEEN 2007 AND 2009
      AND (least(bill_length_mm, bill_depth_mm, flipper_length_mm, body_mass_g) <= 0) IS NOT TRUE
),
measured AS (
    SELECT * FROM valid WHERE isfinite(bill_length_mm + bill_depth_mm + flipper_length_mm + body_mass_g)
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
),
checked AS (
    SELECT record_id, bool_or(v < lower_fence - 1e-9 OR v > upper_fence + 1e-9) AS outlier
    FROM numbers JOIN fences USING (species, measurement)
    GROUP BY record_id
)
SELECT
    code AS species,
    count(record_id) AS records,
    count(outlier) AS measured,
    count(record_id) - count(sex) AS missing_sex,
    avg(body_mass_g) AS mass_mean,
    median(body_mass_g) AS mass_median,
    stddev_samp(body_mass_g) AS mass_std,
    count(*) FILTER (outlier) AS flagged,
    avg(body_mass_g) FILTER (NOT outlier) - avg(body_mass_g) FILTER (outlier IS NOT NULL) AS outlier_change_g,
    avg(body_mass_g) FILTER (outlier IS NOT NULL AND sex IS NOT NULL) - mass_mean AS complete_change_g
FROM code_lists LEFT JOIN valid ON valid.species = code LEFT JOIN checked USING (record_id)
WHERE list_name = 'species'
GROUP BY code
