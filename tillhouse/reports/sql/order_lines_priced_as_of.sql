-- uses: lines_at_sale_price
SELECT * EXCLUDE amount, amount::DOUBLE AS revenue FROM lines_at_sale_price
