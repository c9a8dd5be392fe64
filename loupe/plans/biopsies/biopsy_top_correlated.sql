-- DuckDB: correlations among the twelve measurements closest to the mean radius.
WITH numbers AS (
    SELECT biopsy_id, diagnosis, feature, if(isfinite(v), v, NULL) AS v
    FROM biopsies UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (biopsy_id, diagnosis))))
),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.v + 0 * b.v AS x, b.v + 0 * a.v AS y
    FROM numbers a JOIN numbers b USING (biopsy_id)
),
matrix AS (
    SELECT feature_a, feature_b, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
    FROM pairs
    GROUP BY ALL
),
ranked AS (
    SELECT feature_b AS feature, row_number() OVER (ORDER BY round(abs(r), 12) DESC NULLS LAST, feature_b) AS place
    FROM matrix
    WHERE feature_a = 'mean_radius'
    QUALIFY place <= 12
)
SELECT feature_a, feature_b, a.place::INT AS rank_a, b.place::INT AS rank_b, r
FROM matrix JOIN ranked a ON a.feature = feature_a JOIN ranked b ON b.feature = feature_b
