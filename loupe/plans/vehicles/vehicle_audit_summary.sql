-- DuckDB: the audit counts of the raw vehicle text.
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
cells AS (
    SELECT
        unnest([
            'mpg', 'cylinders', 'displacement', 'horsepower', 'weight', 'acceleration', 'model_year', 'origin'
        ]) AS field,
        fields IS NOT NULL AS is_record,
        unnest(fields[1:8]) AS token,
        unnest(decimals) AS v
    -- The blank row keeps every field in the result when there are no lines.
    FROM (FROM typed UNION ALL SELECT NULL, NULL, NULL)
),
per_field AS (
    SELECT
        field,
        count(token) - count(v) AS invalid,
        count(*) FILTER (is_record AND v IS NULL) AS missing,
        count(*) FILTER (is_record AND CASE field
            WHEN 'cylinders' THEN (v IN (3, 4, 5, 6, 8)) IS NOT TRUE
            WHEN 'origin' THEN (v IN (1, 2, 3)) IS NOT TRUE
            WHEN 'model_year' THEN (v BETWEEN 70 AND 82 AND v = floor(v)) IS NOT TRUE
            ELSE v <= 0
        END) AS out_of_domain
    FROM cells
    GROUP BY field
),
overall AS (
    SELECT
        'all' AS field,
        count(*) AS lines,
        count(fields) AS records,
        count(fields) - count(DISTINCT (decimals, fields[9])) FILTER (fields IS NOT NULL) AS duplicates
    FROM typed
)
SELECT * FROM (UNPIVOT per_field ON invalid, missing, out_of_domain INTO NAME measure VALUE n)
UNION ALL
SELECT * FROM (UNPIVOT overall ON lines, records, duplicates INTO NAME measure VALUE n)
UNION ALL
SELECT 'car_name', 'missing', count(fields) - count(fields[9]) FROM typed
