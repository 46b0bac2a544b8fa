-- uses: cleansed_products, current_products
SELECT stockcode,
    CASE
        WHEN c.unitprice IS NULL THEN 'new'
        WHEN d.unitprice <> c.unitprice AND d.description <> c.description THEN 'both'
        WHEN d.unitprice <> c.unitprice THEN 'price'
        ELSE 'description'
    END AS change,
    d.description, d.unitprice, c.description AS old_description, c.unitprice AS old_unitprice
FROM (
    SELECT stockcode, description, unitprice
    FROM cleansed_products
    WHERE delivery_date = (SELECT max(delivery_date) FROM product_feed)
    EXCEPT
    SELECT stockcode, description, unitprice FROM product_dim WHERE eff_end_date = DATE '2099-12-31'
) d
LEFT JOIN current_products c USING (stockcode)
