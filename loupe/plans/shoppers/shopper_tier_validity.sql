-- DuckDB: the validity indices of the tiers as clusters.
WITH numbers AS (
    UNPIVOT (
        SELECT * FROM shoppers WHERE card_tier IS NOT NULL AND isfinite(age + annual_income_k + spending_score)
    ) ON age, annual_income_k, spending_score INTO NAME feature VALUE v
),
scaled AS (
    SELECT
        shopper_id,
        card_tier,
        feature,
        (v - avg(v) OVER own) / if(min(v) OVER own < max(v) OVER own, stddev_pop(v) OVER own, 1) AS z
    FROM numbers
    WINDOW own AS (PARTITION BY feature)
),
centres AS (SELECT card_tier, feature, if(min(z) < max(z), avg(z), min(z)) AS centre FROM scaled GROUP BY ALL),
members AS (
    SELECT shopper_id, card_tier, sum((z - centre) ** 2) AS inside, sum(centre ** 2) AS apart
    FROM scaled JOIN centres USING (card_tier, feature)
    GROUP BY ALL
),
spreads AS (SELECT card_tier, avg(sqrt(inside)) AS spread FROM members GROUP BY ALL),
tiers AS (SELECT * FROM centres JOIN spreads USING (card_tier)),
ratios AS (
    SELECT a.card_tier, coalesce(max(a.spread + b.spread) / nullif(sqrt(sum((a.centre - b.centre) ** 2)), 0), 0) AS r
    FROM tiers a JOIN tiers b USING (feature)
    GROUP BY a.card_tier, b.card_tier
),
totals AS (
    SELECT count(*) AS n, count(DISTINCT card_tier)::INT AS k, coalesce(sum(inside), 0) AS inertia, sum(apart) AS apart
    FROM members
)
SELECT
    n,
    k,
    inertia,
    CASE WHEN k >= 2 AND k < n THEN
        (SELECT avg(worst) FROM (SELECT max(r) AS worst FROM ratios GROUP BY card_tier))
    END AS davies_bouldin,
    CASE WHEN k >= 2 AND k < n THEN if(inertia = 0, 1, apart / (k - 1) / (inertia / (n - k))) END AS calinski_harabasz
FROM totals
