-- uses: current_products
WITH mean AS (
    SELECT (sum(unitprice * 1000)::HUGEINT * 2 + count(*) * 10) // nullif(count(*) * 20, 0) AS cents
    FROM current_products
)
SELECT stockcode, unitprice AS current_price, (FROM mean) / 100 AS avg_unit_price,
    CASE sign(unitprice * 100 - (FROM mean)::BIGINT)
        WHEN 1 THEN 'Above avg value product' WHEN 0 THEN 'Avg value product' ELSE 'Below avg value product'
    END AS product_group
FROM current_products
