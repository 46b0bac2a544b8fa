-- uses: product_price_bands
SELECT product_group, avg_unit_price, (sum(sum(quantity)) OVER ())::BIGINT AS total_sales,
    sum(quantity)::BIGINT AS sales_by_product_group
FROM product_price_bands LEFT JOIN order_fact USING (stockcode)
GROUP BY product_group, avg_unit_price
