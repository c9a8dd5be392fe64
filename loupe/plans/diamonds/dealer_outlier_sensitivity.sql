-- DuckDB: each dealer's mean price with and without outliers.
WITH used AS (
    SELECT stone_id, dealer_id, carat, depth_pct, table_pct, price, price AS asked
    FROM diamonds
    WHERE dealer_id IS NOT NULL AND isfinite(carat + depth_pct + table_pct + price)
),
numbers AS (UNPIVOT used ON carat, depth_pct, table_pct, price INTO NAME feature VALUE v),
fences AS (
    SELECT
        dealer_id, feature,
        quantile_cont(v, 0.25) AS q1,
        quantile_cont(v, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM numbers
    GROUP BY dealer_id, feature
),
checked AS (
    SELECT stone_id, dealer_id, asked, bool_or(v < lower_fence - 1e-9 OR v > upper_fence + 1e-9) AS outlier
    FROM numbers JOIN fences USING (dealer_id, feature)
    GROUP BY ALL
)
SELECT
    dealer_id,
    count(*) AS n,
    count(*) FILTER (outlier) AS flagged,
    avg(asked) AS all_mean,
    avg(asked) FILTER (NOT outlier) AS unflagged_mean,
    unflagged_mean - all_mean AS change
FROM checked
GROUP BY dealer_id
