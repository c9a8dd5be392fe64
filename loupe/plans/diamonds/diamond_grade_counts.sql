-- DuckDB: the listings of each listed grade.
WITH graded AS (
    SELECT attribute, grade, carat, price
    FROM diamonds UNPIVOT (grade FOR attribute IN (cut, color, clarity))
)
SELECT
    list_name AS attribute,
    code AS grade,
    sort_order,
    count(graded.grade) AS n,
    count(graded.grade) / nullif((SELECT count(*) FROM diamonds), 0) AS share
FROM code_lists LEFT JOIN graded ON graded.attribute = list_name AND graded.grade = code
WHERE list_name IN ('cut', 'color', 'clarity')
GROUP BY list_name, code, sort_order
