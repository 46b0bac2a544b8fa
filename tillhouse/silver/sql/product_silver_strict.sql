-- uses: product_rows
SELECT delivery_date, stockcode, cleaned AS description, price AS unitprice
FROM (
    FROM product_rows
    WHERE regexp_full_match(stockcode, '[0-9]{5}[A-Za-z]?') AND good_text AND price > 0
    QUALIFY stockcode = max(stockcode) OVER (PARTITION BY delivery_date, cleaned)
)
QUALIFY row_number() OVER (PARTITION BY delivery_date, stockcode ORDER BY cleaned, price) = 1
