-- DuckDB: listed clarity against the appraisers' opinions.
WITH counts AS (
    SELECT clarity, clarity_opinion, count(DISTINCT appraisal_id) AS n
    FROM appraisals JOIN diamonds USING (stone_id)
    GROUP BY ALL
)
SELECT a.code AS actual, p.code AS predicted, coalesce(n, 0) AS n
FROM code_lists a
JOIN code_lists p USING (list_name)
LEFT JOIN counts ON clarity = a.code AND clarity_opinion = p.code
WHERE list_name = 'clarity'
