-- DuckDB: each estimate beside the listed price.
WITH once AS (
    SELECT DISTINCT * REPLACE (if(isfinite(price_estimate), price_estimate, NULL) AS price_estimate) FROM appraisals
)
SELECT appraisal_id, price AS actual, price_estimate AS predicted, price - price_estimate AS residual
FROM once LEFT JOIN diamonds USING (stone_id)
