-- DuckDB: the typed records of the good customer CSV lines.
WITH split AS (
    SELECT
        line_id,
        CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^,"]*)){5}') THEN
            [
                nullif(nullif(if(token LIKE '"%', replace(token[2:-2], '""', '"'), token), ''), 'NA')
                FOR token IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^,"]*)', 1)
            ]
        END AS fields
    FROM source_lines
    WHERE dataset = 'shoppers' AND line_no != 1
),
typed AS (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(field AS DOUBLE)) THEN TRY_CAST(field AS DOUBLE) END
            FOR field IN fields
        ] AS decimals,
        CASE WHEN regexp_full_match(fields[1], '[0-9]{1,18}') THEN fields[1]::BIGINT END AS customer_no,
        CASE WHEN regexp_full_match(fields[3], '[0-9]{1,9}') THEN fields[3]::INT END AS age
    FROM split
)
SELECT line_id, customer_no, fields[2] AS gender, age, decimals[4] AS annual_income_k, decimals[5] AS spending_score
FROM typed
WHERE list_count(decimals[4:5]) = list_count(fields[4:5])
  AND (customer_no IS NULL) = (fields[1] IS NULL)
  AND (age IS NULL) = (fields[3] IS NULL)
