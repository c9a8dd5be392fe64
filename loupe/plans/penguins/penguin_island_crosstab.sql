-- DuckDB: the records of each listed species on each island.
SELECT island, code AS species, sort_order AS species_order, count(*) FILTER (penguins.species = code) AS n
FROM penguins JOIN code_lists ON list_name = 'species'
WHERE island IS NOT NULL AND penguins.species IS NOT NULL
GROUP BY island, code, sort_order
