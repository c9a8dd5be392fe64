-- DuckDB: the levels of each categorical column.
WITH texts AS (SELECT species, island, sex, survey_year::VARCHAR AS survey_year FROM penguins)
SELECT column_name, level, count(*) AS n
FROM (UNPIVOT texts ON COLUMNS(*) INTO NAME column_name VALUE level)
GROUP BY ALL
