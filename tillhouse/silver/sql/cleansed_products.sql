-- uses: product_rows
SELECT delivery_date, stockcode, cleaned AS description, price AS unitprice
FROM (
    FROM product_rows
    WHERE good_code AND good_text AND unitprice IS NOT NULL
    QUALIFY stockcode = max(stockcode) OVER (PARTITION BY delivery_date, cleaned)
)
QUALIFY row_number() OVER (PARTITION BY delivery_date, stockcode ORDER BY cleaned, price NULLS LAST) = 1
    AND price > 0
