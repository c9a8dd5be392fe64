-- DuckDB: box-plot numbers of every measurement by diagnosis.
WITH numbers AS (
    SELECT if(diagnosis = 1, 'benign', 'malignant') AS diagnosis_label, feature, v
    FROM biopsies UNPIVOT (v FOR feature IN (COLUMNS(* EXCLUDE (biopsy_id, diagnosis))))
    WHERE diagnosis IN (0, 1) AND isfinite(v)
),
fences AS (
    SELECT
        diagnosis_label, feature,
        quantile_cont(v, 0.25) AS q1,
        quantile_cont(v, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM numbers
    GROUP BY diagnosis_label, feature
),
boxes AS (
    SELECT
        diagnosis_label, feature,
        count(*) AS n,
        q1,
        median(v) AS median,
        q3,
        least(q1, min(v) FILTER (v >= lower_fence - 1e-9)) AS whisker_low,
        greatest(q3, max(v) FILTER (v <= upper_fence + 1e-9)) AS whisker_high
    FROM numbers JOIN fences USING (diagnosis_label, feature)
    GROUP BY diagnosis_label, feature, q1, q3
)
SELECT boxes.*, count(*) FILTER (v < whisker_low) AS below, count(*) FILTER (v > whisker_high) AS above
FROM boxes JOIN numbers USING (diagnosis_label, feature)
GROUP BY ALL
