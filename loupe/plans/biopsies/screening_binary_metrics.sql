-- DuckDB: each lab's metrics, with the AUC from the rank sum of its benign readings.
WITH readings AS (
    SELECT DISTINCT screenings.*, diagnosis
    FROM screenings JOIN biopsies USING (biopsy_id)
    WHERE lab IS NOT NULL AND diagnosis IN (0, 1)
),
counts AS (
    SELECT
        lab,
        count(*) FILTER (diagnosis = 1 AND verdict = 1) AS tp,
        count(*) FILTER (diagnosis = 0 AND verdict = 1) AS fp,
        count(*) FILTER (diagnosis = 1 AND verdict = 0) AS fn,
        count(*) FILTER (diagnosis = 0 AND verdict = 0) AS tn
    FROM readings
    GROUP BY lab
),
ranked AS (
    SELECT
        lab,
        diagnosis,
        rank() OVER (PARTITION BY lab ORDER BY benign_score)
            + (count(*) OVER (PARTITION BY lab, benign_score) - 1) / 2 AS place
    FROM readings
    WHERE isfinite(benign_score)
),
areas AS (
    SELECT
        lab,
        sum(diagnosis) AS benign,
        (sum(place * diagnosis) - benign * (benign + 1) / 2) / nullif(benign * (count(*) - benign), 0) AS roc_auc
    FROM ranked
    GROUP BY lab
)
SELECT
    counts.*,
    coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    roc_auc
FROM counts LEFT JOIN areas USING (lab)
