-- uses: current_products
SELECT stockcode, v.description, v.unitprice, eff_start_date, c.unitprice AS current_price
FROM product_dim v LEFT JOIN current_products c USING (stockcode)
WHERE eff_start_date <= DATE '2023-06-30' AND DATE '2023-06-30' < eff_end_date
QUALIFY row_number() OVER (PARTITION BY stockcode ORDER BY eff_start_date DESC, v.unitprice, v.description) = 1
