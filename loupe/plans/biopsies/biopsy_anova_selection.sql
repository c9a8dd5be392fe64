-- DuckDB: the ANOVA F score and rank of every feature.
WITH ratios AS (
    SELECT
        *,
        if(isfinite(mean_texture), mean_radius / (mean_texture + 1e-6), NULL) AS radius_texture_ratio,
        if(isfinite(mean_area), mean_concavity / (mean_area + 1e-6), NULL) AS concavity_area_ratio,
        if(isfinite(mean_radius), mean_perimeter / (mean_radius + 1e-6), NULL) AS perimeter_radius_ratio
    FROM biopsies
),
numbers AS (
    SELECT *
    FROM ratios UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (biopsy_id, diagnosis))))
),
cases AS (
    SELECT *
    FROM numbers
    WHERE diagnosis IN (0, 1) AND isfinite(v)
    QUALIFY count(*) OVER (PARTITION BY biopsy_id) = 33
),
deviations AS (
    SELECT
        feature,
        diagnosis,
        if(min(v) OVER own < max(v) OVER own, v - avg(v) OVER own, 0) AS inside,
        avg(v) OVER own - avg(v) OVER (PARTITION BY feature) AS apart
    FROM cases
    WINDOW own AS (PARTITION BY feature, diagnosis)
),
scores AS (
    SELECT feature, sum(apart ** 2) / nullif(sum(inside ** 2), 0) * (count(*) - 2) AS f_score
    FROM deviations
    GROUP BY feature
    HAVING count(DISTINCT diagnosis) = 2
)
SELECT
    feature,
    f_score,
    (row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature))::INT AS f_rank,
    f_rank <= 15 AS selected
FROM (SELECT DISTINCT feature FROM numbers) LEFT JOIN scores USING (feature)
