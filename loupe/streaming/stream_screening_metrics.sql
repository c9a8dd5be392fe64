-- DuckDB: the monthly metrics once all screenings have arrived.
WITH readings AS (
    SELECT DISTINCT screenings.*, diagnosis
    FROM screenings JOIN biopsies USING (biopsy_id)
    WHERE lab IS NOT NULL AND diagnosis IN (0, 1)
)
SELECT
    lab,
    date_trunc('month', screened_at)::DATE AS month_start,
    count(*) FILTER (diagnosis = 1 AND verdict = 1) AS tp,
    count(*) FILTER (diagnosis = 0 AND verdict = 1) AS fp,
    count(*) FILTER (diagnosis = 1 AND verdict = 0) AS fn,
    count(*) FILTER (diagnosis = 0 AND verdict = 0) AS tn,
    (tp + tn) / count(*) AS accuracy,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM readings
WHERE screened_at IS NOT NULL AND verdict IN (0, 1)
GROUP BY lab, month_start
