-- uses: product_silver_load
SELECT * EXCLUDE delivery_date, delivery_date AS eff_start_date,
    lead(delivery_date, 1, DATE '2099-12-31') OVER (PARTITION BY stockcode ORDER BY delivery_date) AS eff_end_date
FROM (
    FROM product_silver_load
    QUALIFY (description, unitprice, product_category) IS DISTINCT FROM
        lag((description, unitprice, product_category)) OVER (PARTITION BY stockcode ORDER BY delivery_date)
)
