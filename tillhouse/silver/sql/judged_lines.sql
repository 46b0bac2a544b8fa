-- uses: order_lines
SELECT *,
    CASE
        WHEN units IS NULL THEN 'unreadable_quantity'
        WHEN units <= 0 THEN 'non_positive_quantity'
        WHEN customerid IS NULL THEN 'missing_customer'
        WHEN customerid NOT IN (SELECT customerid FROM customer_dim) THEN 'unknown_customer'
        WHEN stockcode IS NULL
            OR stockcode NOT IN (SELECT stockcode FROM product_dim WHERE eff_end_date = DATE '2099-12-31')
            THEN 'unknown_product'
    END AS reason
FROM order_lines
