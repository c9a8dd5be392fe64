-- DuckDB: the violations of each rule for penguin records.
WITH records AS (
    SELECT * REPLACE (
        if(isfinite(bill_length_mm), bill_length_mm, NULL) AS bill_length_mm,
        if(isfinite(bill_depth_mm), bill_depth_mm, NULL) AS bill_depth_mm,
        if(isfinite(flipper_length_mm), flipper_length_mm, NULL) AS flipper_length_mm,
        if(isfinite(body_mass_g), body_mass_g, NULL) AS body_mass_g
    )
    FROM penguins
),
checks (check_name, violations) AS (
    SELECT 'species', count(*) FROM records
    WHERE (species IN (SELECT code FROM code_lists WHERE list_name = 'species')) IS NOT TRUE
    UNION ALL
    SELECT 'island', count(*) FROM records
    WHERE (island IN (SELECT code FROM code_lists WHERE list_name = 'island')) IS NOT TRUE
    UNION ALL
    SELECT 'sex', count(*) FROM records WHERE sex NOT IN ('female', 'male')
    UNION ALL
    SELECT 'survey_year', count(*) FROM records WHERE (survey_year BETWEEN 2007 AND 2009) IS NOT TRUE
    UNION ALL
    SELECT 'bill_length_mm', count(*) FROM records WHERE bill_length_mm <= 0
    UNION ALL
    SELECT 'bill_depth_mm', count(*) FROM records WHERE bill_depth_mm <= 0
    UNION ALL
    SELECT 'flipper_length_mm', count(*) FROM records WHERE flipper_length_mm <= 0
    UNION ALL
    SELECT 'body_mass_g', count(*) FROM records WHERE body_mass_g <= 0
    UNION ALL
    SELECT 'duplicates', (SELECT count(*) FROM records) - count(*)
    FROM (SELECT DISTINCT * EXCLUDE (record_id) FROM records)
)
SELECT *, violations = 0 AS passed FROM checks
