-- DuckDB: 18-bin histograms of the continuous measurements.
WITH numbers AS (
    SELECT feature, v
    FROM vehicles UNPIVOT (v FOR feature IN (displacement, horsepower, weight, acceleration))
    WHERE isfinite(v)
),
ranges AS (
    SELECT
        feature,
        min(v) - if(min(v) = max(v), 0.5, 0) AS low,
        max(v) + if(min(v) = max(v), 0.5, 0) AS high,
        median(v) AS median
    FROM numbers
    GROUP BY feature
),
counts AS (
    SELECT feature, least(floor(18 * (v - low) / (high - low)), 17)::INT AS bin, count(*) AS n
    FROM numbers JOIN ranges USING (feature)
    GROUP BY ALL
)
SELECT
    feature,
    bin,
    low + bin * (high - low) / 18 AS bin_start,
    low + (bin + 1) * (high - low) / 18 AS bin_end,
    coalesce(n, 0) AS n,
    median
FROM (SELECT *, unnest(range(18))::INT AS bin FROM ranges) LEFT JOIN counts USING (feature, bin)
