-- DuckDB: the listings after a round trip through CSV.
SELECT * REPLACE (
    if(isnan(carat), NULL, carat) AS carat,
    if(isnan(depth_pct), NULL, depth_pct) AS depth_pct,
    if(isnan(table_pct), NULL, table_pct) AS table_pct,
    if(isnan(x_mm), NULL, x_mm) AS x_mm,
    if(isnan(y_mm), NULL, y_mm) AS y_mm,
    if(isnan(z_mm), NULL, z_mm) AS z_mm
)
FROM diamonds
