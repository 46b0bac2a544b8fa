-- uses: product_rows
SELECT DISTINCT stockcode, cleaned AS description FROM product_rows WHERE good_code AND good_text
