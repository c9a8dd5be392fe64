-- DuckDB: each listing's appraisal count and mean estimate.
WITH once AS (
    SELECT DISTINCT * REPLACE (if(isfinite(price_estimate), price_estimate, NULL) AS price_estimate) FROM appraisals
)
SELECT
    stone_id,
    count(appraisal_id) > 0 AS appraised,
    count(appraisal_id) AS appraisal_count,
    avg(price_estimate) AS mean_estimate
FROM diamonds LEFT JOIN once USING (stone_id)
GROUP BY stone_id
