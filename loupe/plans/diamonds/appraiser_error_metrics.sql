-- DuckDB: each appraiser's price errors.
WITH once AS (
    SELECT DISTINCT * REPLACE (if(isfinite(price_estimate), price_estimate, NULL) AS price_estimate) FROM appraisals
)
SELECT
    appraiser_id,
    count(*) AS n,
    sqrt(avg((price - price_estimate) ** 2)) AS rmse,
    avg(abs(price - price_estimate)) AS mae,
    CASE WHEN min(price) < max(price) THEN 1 - avg((price - price_estimate) ** 2) / var_pop(price) END AS r2
FROM once JOIN diamonds USING (stone_id)
WHERE appraiser_id IS NOT NULL AND price IS NOT NULL AND price_estimate IS NOT NULL
GROUP BY appraiser_id
