-- DuckDB: the listings that survive cleaning.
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
SELECT min(stone_id) AS stone_id, carat, cut, color, clarity, depth_pct, table_pct, price, x_mm, y_mm, z_mm
FROM listings
WHERE x_mm > 0 AND y_mm > 0 AND z_mm > 0
  AND (y_mm > 20 OR z_mm > 10 OR depth_pct NOT BETWEEN 40 AND 80 OR table_pct NOT BETWEEN 40 AND 80) IS NOT TRUE
GROUP BY ALL
