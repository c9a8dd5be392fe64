-- DuckDB: the status and typed fields of every penguin CSV line.
WITH split AS (
    SELECT
        line_id,
        CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^,"]*)){8}') THEN
            [
                nullif(nullif(if(token LIKE '"%', replace(token[2:-2], '""', '"'), token), ''), 'NA')
                FOR token IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^,"]*)', 1)
            ]
        END AS fields
    FROM source_lines
    WHERE dataset = 'penguins' AND line_no != 1 AND line_text != ''
),
typed AS (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(field AS DOUBLE)) THEN TRY_CAST(field AS DOUBLE) END
            FOR field IN fields
        ] AS decimals,
        CASE WHEN regexp_full_match(fields[8], '[0-9]{1,9}') THEN fields[8]::INT END AS survey_year
    FROM split
)
SELECT
    line_id,
    CASE
        WHEN fields IS NULL THEN 'bad_shape'
        WHEN list_count(decimals[3:6]) < list_count(fields[3:6]) THEN 'bad_number'
        WHEN survey_year IS NULL AND fields[8] IS NOT NULL THEN 'bad_number'
        ELSE 'ok'
    END AS status,
    fields[1] AS species,
    fields[2] AS island,
    decimals[3] AS bill_length_mm,
    decimals[4] AS bill_depth_mm,
    decimals[5] AS flipper_length_mm,
    decimals[6] AS body_mass_g,
    fields[7] AS sex,
    survey_year
FROM typed
