-- DuckDB: the count and share of each listed species.
SELECT code AS species, count(record_id) AS n, count(record_id) / nullif((SELECT count(*) FROM penguins), 0) AS share
FROM code_lists LEFT JOIN penguins ON penguins.species = code
WHERE list_name = 'species'
GROUP BY code
