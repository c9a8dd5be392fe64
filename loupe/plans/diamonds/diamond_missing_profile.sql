-- DuckDB: the gaps in each column of the listings.
WITH counts (column_name, kind, total_rows, present) AS (
    SELECT 'stone_id', 'integer', count(*), count(stone_id) FROM diamonds
    UNION ALL SELECT 'dealer_id', 'integer', count(*), count(dealer_id) FROM diamonds
    UNION ALL SELECT 'listed_at', 'timestamp', count(*), count(listed_at) FROM diamonds
    UNION ALL SELECT 'carat', 'float', count(*), count(*) FILTER (isfinite(carat)) FROM diamonds
    UNION ALL SELECT 'cut', 'text', count(*), count(cut) FROM diamonds
    UNION ALL SELECT 'color', 'text', count(*), count(color) FROM diamonds
    UNION ALL SELECT 'clarity', 'text', count(*), count(clarity) FROM diamonds
    UNION ALL SELECT 'depth_pct', 'float', count(*), count(*) FILTER (isfinite(depth_pct)) FROM diamonds
    UNION ALL SELECT 'table_pct', 'float', count(*), count(*) FILTER (isfinite(table_pct)) FROM diamonds
    UNION ALL SELECT 'price', 'integer', count(*), count(price) FROM diamonds
    UNION ALL SELECT 'x_mm', 'float', count(*), count(*) FILTER (isfinite(x_mm)) FROM diamonds
    UNION ALL SELECT 'y_mm', 'float', count(*), count(*) FILTER (isfinite(y_mm)) FROM diamonds
    UNION ALL SELECT 'z_mm', 'float', count(*), count(*) FILTER (isfinite(z_mm)) FROM diamonds
    UNION ALL SELECT 'remarks', 'text', count(*), count(remarks) FROM diamonds
)
SELECT
    column_name,
    kind,
    total_rows,
    total_rows - present AS missing,
    100 * (total_rows - present) / nullif(total_rows, 0) AS missing_pct
FROM counts
