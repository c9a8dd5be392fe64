-- DuckDB: the rows, columns and missing cells of each tabular input.
WITH cells AS (
    SELECT 'biopsies' AS table_name, [UNPACK(typeof(COLUMNS(*)) || ':' || COLUMNS(*))] AS typed FROM biopsies
    UNION ALL SELECT 'diamonds', [UNPACK(typeof(COLUMNS(*)) || ':' || COLUMNS(*))] FROM diamonds
    UNION ALL SELECT 'penguins', [UNPACK(typeof(COLUMNS(*)) || ':' || COLUMNS(*))] FROM penguins
    UNION ALL SELECT 'shoppers', [UNPACK(typeof(COLUMNS(*)) || ':' || COLUMNS(*))] FROM shoppers
    UNION ALL SELECT 'vehicles', [UNPACK(typeof(COLUMNS(*)) || ':' || COLUMNS(*))] FROM vehicles
),
counted AS (
    SELECT *, len([cell FOR cell IN typed IF cell IS NULL OR regexp_full_match(cell, 'DOUBLE:-?(nan|inf)')]) AS gaps
    FROM cells
)
SELECT
    table_name,
    count(*) AS row_count,
    max(len(typed))::INT AS column_count,
    sum(gaps)::BIGINT AS missing_cells,
    count(*) FILTER (gaps > 0) AS incomplete_rows
FROM counted
GROUP BY table_name
