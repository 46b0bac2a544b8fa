-- uses: lines_at_sale_price
WITH codes AS (
    SELECT sum(quantity) AS volume, ((sum(amount) * 1000)::HUGEINT * 2 + volume) // (2 * volume) AS price
    FROM lines_at_sale_price
    WHERE unitprice IS NOT NULL
    GROUP BY stockcode
), ranked AS (
    SELECT *,
        (rank() OVER (ORDER BY price) + count(*) OVER (ORDER BY price)) / 2 AS price_rank,
        (rank() OVER (ORDER BY volume) + count(*) OVER (ORDER BY volume)) / 2 AS volume_rank,
        count(DISTINCT price) OVER () > 1 AND count(DISTINCT volume) OVER () > 1 AS both_vary
    FROM codes
)
SELECT count(*) AS products,
    corr(price, volume) FILTER (both_vary) AS pearson, corr(price_rank, volume_rank) FILTER (both_vary) AS spearman
FROM ranked
