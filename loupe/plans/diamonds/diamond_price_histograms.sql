-- DuckDB: 50-bin histograms of the price and its logarithm.
WITH prices AS (
    SELECT 'raw' AS scale, price::DOUBLE AS v FROM diamonds WHERE price IS NOT NULL
    UNION ALL
    SELECT 'log', ln(1 + price) FROM diamonds WHERE price >= 0
),
ranges AS (
    SELECT
        scale,
        min(v) - if(min(v) = max(v), 0.5, 0) AS low,
        max(v) + if(min(v) = max(v), 0.5, 0) AS high,
        median(v) AS median
    FROM prices
    GROUP BY scale
),
counts AS (
    SELECT scale, least(floor(50 * (v - low) / (high - low)), 49)::INT AS bin, count(*) AS n
    FROM prices JOIN ranges USING (scale)
    GROUP BY ALL
)
SELECT
    scale,
    bin,
    low + bin * (high - low) / 50 AS bin_start,
    low + (bin + 1) * (high - low) / 50 AS bin_end,
    coalesce(n, 0) AS n,
    median
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN counts USING (scale, bin)
