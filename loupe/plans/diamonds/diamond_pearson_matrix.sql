-- DuckDB: pairwise-complete correlations of the numeric attributes.
WITH numbers AS (
    SELECT stone_id, attribute, if(isfinite(v), v, NULL) AS v
    FROM diamonds UNPIVOT INCLUDE NULLS (v FOR attribute IN (carat, depth_pct, table_pct, price, x_mm, y_mm, z_mm))
),
pairs AS (
    SELECT a.attribute AS column_a, b.attribute AS column_b, a.v + 0 * b.v AS x, b.v + 0 * a.v AS y
    FROM numbers a JOIN numbers b USING (stone_id)
)
SELECT column_a, column_b, count(x) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM pairs
GROUP BY ALL
