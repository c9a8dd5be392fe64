-- DuckDB: the gaps per dealer and attribute.
WITH counts AS (
    SELECT
        dealer_id,
        count(*) AS listings,
        count(*) FILTER (isfinite(carat)) AS carat,
        count(cut) AS cut,
        count(color) AS color,
        count(clarity) AS clarity,
        count(*) FILTER (isfinite(depth_pct)) AS depth_pct,
        count(*) FILTER (isfinite(table_pct)) AS table_pct,
        count(price) AS price,
        count(*) FILTER (isfinite(x_mm)) AS x_mm,
        count(*) FILTER (isfinite(y_mm)) AS y_mm,
        count(*) FILTER (isfinite(z_mm)) AS z_mm
    FROM diamonds
    WHERE dealer_id IS NOT NULL
    GROUP BY dealer_id
)
SELECT dealer_id, attribute, listings, listings - present AS missing, (listings - present) / listings AS missing_rate
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (dealer_id, listings)) INTO NAME attribute VALUE present)
