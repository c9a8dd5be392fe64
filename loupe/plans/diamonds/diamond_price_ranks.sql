-- DuckDB: average price ranks in the market and within each dealer.
SELECT
    stone_id,
    CASE WHEN price IS NOT NULL THEN
        rank() OVER (ORDER BY price) + (count(*) OVER (PARTITION BY price) - 1) / 2
    END AS market_rank,
    CASE WHEN price IS NOT NULL AND dealer_id IS NOT NULL THEN
        rank() OVER (PARTITION BY dealer_id ORDER BY price) + (count(*) OVER (PARTITION BY dealer_id, price) - 1) / 2
    END AS dealer_rank
FROM diamonds
