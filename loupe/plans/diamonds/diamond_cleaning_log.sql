-- DuckDB: the rows that each cleaning rule removes.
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
),
checked AS (
    SELECT
        CASE
            WHEN (x_mm > 0 AND y_mm > 0 AND z_mm > 0) IS NOT TRUE THEN 'size'
            WHEN y_mm > 20 OR z_mm > 10 OR depth_pct NOT BETWEEN 40 AND 80 OR table_pct NOT BETWEEN 40 AND 80
                THEN 'outlier'
            ELSE 'kept'
        END AS fate,
        10 - list_count([carat, depth_pct, table_pct, price, x_mm, y_mm, z_mm])
           - list_count([cut, color, clarity]) AS gaps
    FROM (SELECT DISTINCT carat, cut, color, clarity, depth_pct, table_pct, price, x_mm, y_mm, z_mm FROM listings)
)
SELECT
    (SELECT count(*) FROM diamonds) AS rows_before,
    (SELECT count(*) FROM diamonds) - count(*) AS duplicates_removed,
    count(*) FILTER (fate = 'size') AS bad_size_removed,
    count(*) FILTER (fate = 'outlier') AS outliers_removed,
    coalesce(sum(gaps) FILTER (fate = 'kept'), 0)::BIGINT AS missing_cells,
    count(*) FILTER (fate = 'kept') AS rows_after
FROM checked
