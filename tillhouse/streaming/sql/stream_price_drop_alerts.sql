-- uses: cleansed_products, current_products
WITH steps AS (
    SELECT stockcode, delivery_date,
        coalesce(lag(d.unitprice) OVER (PARTITION BY stockcode ORDER BY delivery_date), c.unitprice) AS old_price,
        d.unitprice AS new_price
    FROM cleansed_products d LEFT JOIN current_products c USING (stockcode)
)
SELECT *, (old_price - new_price) / old_price AS drop_share FROM steps WHERE new_price <= old_price * 0.8
