-- DuckDB: the diagnosis names and shape ratios.
WITH ratios AS (
    SELECT
        *,
        if(isfinite(mean_texture), mean_radius / (mean_texture + 1e-6), NULL) AS radius_texture_ratio,
        if(isfinite(mean_area), mean_concavity / (mean_area + 1e-6), NULL) AS concavity_area_ratio,
        if(isfinite(mean_radius), mean_perimeter / (mean_radius + 1e-6), NULL) AS perimeter_radius_ratio
    FROM biopsies
)
SELECT
    biopsy_id,
    CASE diagnosis WHEN 0 THEN 'malignant' WHEN 1 THEN 'benign' END AS diagnosis_label,
    if(isfinite(radius_texture_ratio), radius_texture_ratio, NULL) AS radius_texture_ratio,
    if(isfinite(concavity_area_ratio), concavity_area_ratio, NULL) AS concavity_area_ratio,
    if(isfinite(perimeter_radius_ratio), perimeter_radius_ratio, NULL) AS perimeter_radius_ratio
FROM ratios
