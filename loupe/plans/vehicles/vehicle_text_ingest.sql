-- DuckDB: the status and typed fields of every vehicle line.
WITH split AS (
    SELECT
        line_id,
        CASE WHEN regexp_full_match(' ' || line_text, '([ \t]+("[^"]*"|[^ \t"]+)){9}[ \t]*') THEN
            [nullif(replace(token, '"', ''), '?') FOR token IN regexp_extract_all(line_text, '"[^"]*"|[^ \t"]+')]
        END AS fields
    FROM source_lines
    WHERE dataset = 'vehicles'
),
typed AS (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(field AS DOUBLE)) THEN TRY_CAST(field AS DOUBLE) END
            FOR field IN fields[1:8]
        ] AS decimals
    FROM split
),
named AS (
    SELECT
        *,
        decimals[1] AS mpg,
        decimals[2] AS cylinders,
        decimals[3] AS displacement,
        decimals[4] AS horsepower,
        decimals[5] AS weight,
        decimals[6] AS acceleration,
        decimals[7] AS model_year,
        decimals[8] AS origin,
        fields[9] AS car_name,
        row_number() OVER (PARTITION BY decimals, fields[9] ORDER BY line_id) AS occurrence
    FROM typed
)
SELECT
    line_id,
    CASE
        WHEN fields IS NULL THEN 'bad_shape'
        WHEN list_count(decimals) < list_count(fields[1:8]) THEN 'bad_number'
        WHEN (
            mpg IS NOT NULL AND car_name IS NOT NULL AND least(mpg, displacement, horsepower, weight, acceleration) > 0
            AND cylinders IN (3, 4, 5, 6, 8) AND origin IN (1, 2, 3)
            AND model_year BETWEEN 70 AND 82 AND model_year = floor(model_year)
        ) IS NOT TRUE THEN 'bad_domain'
        WHEN occurrence > 1 THEN 'duplicate'
        ELSE 'ok'
    END AS status,
    mpg, cylinders, displacement, horsepower, weight, acceleration, model_year, origin, car_name
FROM named
