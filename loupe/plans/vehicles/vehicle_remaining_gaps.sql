-- DuckDB: each field's missing cells before and after horsepower is filled.
WITH fill AS (
    SELECT median(horsepower) AS fill_value FROM vehicles WHERE cohort = 'base' AND isfinite(horsepower)
),
flags AS (
    SELECT vehicle_id, isfinite(COLUMNS(* EXCLUDE (vehicle_id, cohort, car_name))) IS NOT TRUE AS "\0",
           car_name IS NULL AS car_name
    FROM vehicles
),
cells AS (
    SELECT *, gap AND (field != 'horsepower' OR fill_value IS NULL) AS remains
    FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE vehicle_id) INTO NAME field VALUE gap), fill
)
SELECT
    coalesce(field, 'all') AS field,
    count(*) FILTER (gap) AS missing_before,
    count(*) FILTER (remains) AS missing_after,
    count(DISTINCT vehicle_id) FILTER (remains) AS incomplete_rows,
    IF(field = 'horsepower', max(fill_value), NULL) AS fill_value
FROM cells
GROUP BY ROLLUP (field)
