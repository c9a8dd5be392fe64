-- DuckDB: each listing's position in listing order.
SELECT stone_id, row_number() OVER (ORDER BY listed_at NULLS LAST, stone_id) AS row_id
FROM diamonds
