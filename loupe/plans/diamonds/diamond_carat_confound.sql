-- DuckDB: each grade's mean price, plain and at equal carat.
WITH graded AS (
    SELECT attribute, grade, carat, price
    FROM diamonds UNPIVOT (grade FOR attribute IN (cut, color, clarity))
),
centred AS (
    SELECT
        graded.*,
        if(min(carat) OVER own < max(carat) OVER own, carat - avg(carat) OVER own, 0) AS dx,
        price - avg(price) OVER own AS dy
    FROM graded JOIN code_lists ON list_name = attribute AND code = grade
    WHERE isfinite(carat) AND price IS NOT NULL
    WINDOW own AS (PARTITION BY attribute, grade)
),
slopes AS (
    SELECT attribute, sum(dx * dy) / nullif(sum(dx * dx), 0) AS slope, avg(carat) AS centre FROM centred GROUP BY ALL
)
SELECT
    attribute,
    grade,
    count(*) AS n,
    avg(carat) AS mean_carat,
    avg(price) AS mean_price,
    slope,
    avg(price) - slope * (avg(carat) - centre) AS adjusted_price
FROM centred JOIN slopes USING (attribute)
GROUP BY attribute, grade, slope, centre
