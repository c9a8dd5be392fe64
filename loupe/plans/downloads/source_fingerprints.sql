-- DuckDB: every download's digest, size and line count.
WITH contents AS (
    SELECT
        download_id,
        expected_lines,
        coalesce(string_agg(line_text || chr(10), '' ORDER BY line_no, line_id), '') AS content,
        count(line_id) AS line_count
    FROM downloads LEFT JOIN source_lines USING (download_id)
    GROUP BY download_id, expected_lines
)
SELECT
    download_id,
    sha256(content) AS sha256,
    strlen(content) AS byte_count,
    line_count,
    (line_count = expected_lines) IS TRUE AS count_ok
FROM contents
