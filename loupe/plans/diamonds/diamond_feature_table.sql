-- DuckDB: the features of the clean, complete stones.
WITH stones AS (
    SELECT min(stone_id) AS stone_id, carat, cut, color, clarity, depth_pct, table_pct, price, x_mm, y_mm, z_mm
    FROM diamonds
    WHERE isfinite(carat + depth_pct + table_pct + price + x_mm + y_mm + z_mm)
      AND carat > 0 AND x_mm > 0 AND y_mm > 0 AND z_mm > 0 AND y_mm <= 20 AND z_mm <= 10
      AND depth_pct BETWEEN 40 AND 80 AND table_pct BETWEEN 40 AND 80
    GROUP BY ALL
)
SELECT
    stone_id,
    x_mm * y_mm * z_mm AS volume,
    price / carat AS price_per_carat,
    CASE WHEN price >= 0 THEN ln(1 + price) END AS log_price,
    cuts.sort_order AS cut_enc,
    colors.sort_order AS color_enc,
    clarities.sort_order AS clarity_enc
FROM stones
JOIN code_lists cuts ON cuts.list_name = 'cut' AND cuts.code = cut
JOIN code_lists colors ON colors.list_name = 'color' AND colors.code = color
JOIN code_lists clarities ON clarities.list_name = 'clarity' AND clarities.code = clarity
