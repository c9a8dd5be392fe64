-- DuckDB: the copy that the store keeps of each file.
WITH checked AS (
    SELECT download_id, file_name, fetched_at, count(line_id) AS lines, (lines = expected_lines) IS TRUE AS valid
    FROM downloads LEFT JOIN source_lines USING (download_id)
    GROUP BY download_id, file_name, fetched_at, expected_lines
)
SELECT
    file_name,
    count(*) AS attempts,
    count(*) FILTER (NOT valid) AS rejected,
    last(download_id ORDER BY fetched_at, download_id) FILTER (valid) AS download_id,
    last(lines ORDER BY fetched_at, download_id) FILTER (valid) AS line_count
FROM checked
GROUP BY file_name
