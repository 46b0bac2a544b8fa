SELECT stockcode, description, unitprice
FROM product_dim
WHERE eff_end_date = DATE '2099-12-31'
QUALIFY row_number() OVER (PARTITION BY stockcode ORDER BY unitprice, description) = 1
