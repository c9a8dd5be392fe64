-- DuckDB: the count and share of each diagnosis.
SELECT
    if(diagnosis = 1, 'benign', 'malignant') AS diagnosis_label,
    count(*) AS n,
    count(*) / (SELECT count(*) FROM biopsies) AS share
FROM biopsies
WHERE diagnosis IN (0, 1)
GROUP BY diagnosis
