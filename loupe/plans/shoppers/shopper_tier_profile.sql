-- DuckDB: each tier's size, rounded means and their z-scores.
WITH numbers AS (
    UNPIVOT (
        SELECT * FROM shoppers WHERE card_tier IS NOT NULL AND isfinite(age + annual_income_k + spending_score)
    ) ON age, annual_income_k, spending_score INTO NAME feature VALUE v
),
profile AS (
    SELECT
        card_tier,
        feature,
        count(*) AS n,
        round_even(100 * count(*) / sum(count(*)) OVER (PARTITION BY feature) * 10, 0) / 10 AS percentage,
        round_even(avg(v) * 100, 0) / 100 AS mean
    FROM numbers
    GROUP BY card_tier, feature
)
SELECT
    *,
    CASE WHEN min(mean) OVER tiers < max(mean) OVER tiers THEN
        (mean - avg(mean) OVER tiers) / stddev_samp(mean) OVER tiers
    END AS z_score
FROM profile
WINDOW tiers AS (PARTITION BY feature)
