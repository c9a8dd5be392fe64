-- DuckDB: the car names that standardising changes.
WITH normalized AS (
    SELECT
        vehicle_id,
        car_name AS car_name_raw,
        trim(regexp_replace(lower(car_name), '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' ') AS plain
    FROM vehicles
),
corrected AS (
    SELECT vehicle_id, car_name_raw, coalesce(canonical || substr(plain, length(code) + 1), plain) AS car_name
    FROM normalized
    LEFT JOIN (SELECT * FROM code_lists WHERE list_name = 'make_alias') ON starts_with(plain || ' ', code || ' ')
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY length(code) DESC) = 1
)
SELECT * FROM corrected WHERE car_name != car_name_raw
