-- DuckDB: the groups of identical listings.
WITH listings AS (
    SELECT * REPLACE (
        if(isfinite(carat), carat, NULL) AS carat,
        if(isfinite(depth_pct), depth_pct, NULL) AS depth_pct,
        if(isfinite(table_pct), table_pct, NULL) AS table_pct,
        if(isfinite(x_mm), x_mm, NULL) AS x_mm,
        if(isfinite(y_mm), y_mm, NULL) AS y_mm,
        if(isfinite(z_mm), z_mm, NULL) AS z_mm
    )
    FROM diamonds
)
SELECT min(stone_id) AS first_stone_id, count(*) - 1 AS repeats, count(DISTINCT dealer_id) AS dealers
FROM listings
GROUP BY carat, cut, color, clarity, depth_pct, table_pct, price, x_mm, y_mm, z_mm
HAVING count(*) > 1
