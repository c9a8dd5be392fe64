-- DuckDB: exact statistics of all ten attributes.
WITH numbers AS (
    SELECT stone_id, attribute, if(isfinite(v), v, NULL) AS v
    FROM diamonds UNPIVOT INCLUDE NULLS (v FOR attribute IN (carat, depth_pct, table_pct, price, x_mm, y_mm, z_mm))
),
levels AS (
    SELECT attribute, v, count(v) AS copies
    FROM diamonds UNPIVOT INCLUDE NULLS (v FOR attribute IN (cut, color, clarity))
    GROUP BY ALL
)
SELECT
    attribute,
    sum(copies)::BIGINT AS n,
    count(v) AS distinct_values,
    first(v ORDER BY copies DESC, v) AS top_value,
    nullif(max(copies), 0) AS top_count
FROM levels
GROUP BY attribute
UNION ALL BY NAME
SELECT
    attribute,
    count(v) AS n,
    avg(v) AS mean,
    stddev_samp(v) AS std,
    min(v) AS minimum,
    quantile_cont(v, 0.25) AS q1,
    quantile_cont(v, 0.5) AS median,
    quantile_cont(v, 0.75) AS q3,
    max(v) AS maximum
FROM numbers
GROUP BY attribute
