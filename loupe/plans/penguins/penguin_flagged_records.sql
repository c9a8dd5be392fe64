-- DuckDB: the records that are outliers within their species.
WITH measured AS (
    SELECT *, row_number() OVER (ORDER BY record_id) AS source_row
    FROM penguins
    QUALIFY isfinite(bill_length_mm + bill_depth_mm + flipper_length_mm + body_mass_g)
),
numbers AS (
    UNPIVOT measured ON bill_length_mm, bill_depth_mm, flipper_length_mm, body_mass_g INTO NAME measurement VALUE v
),
fences AS (
    SELECT
        species, measurement,
        quantile_cont(v, 0.25) AS q1,
        quantile_cont(v, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM numbers
    GROUP BY species, measurement
)
SELECT
    record_id,
    source_row,
    species,
    string_agg(
        measurement, ', '
        ORDER BY list_position(['bill_length_mm', 'bill_depth_mm', 'flipper_length_mm', 'body_mass_g'], measurement)
    ) AS flagged_fields
FROM numbers JOIN fences USING (species, measurement)
WHERE v < lower_fence - 1e-9 OR v > upper_fence + 1e-9
GROUP BY ALL
