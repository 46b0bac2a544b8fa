-- uses: last_month_price_versions, current_products
WITH old AS (
    FROM last_month_price_versions
    WHERE eff_end_date < DATE '2099-12-31'
    QUALIFY row_number() OVER (PARTITION BY stockcode ORDER BY eff_start_date DESC, unitprice) = 1
)
SELECT (dense_rank() OVER (ORDER BY old.unitprice - c.unitprice DESC))::INTEGER AS rank, stockcode, c.description,
    old.unitprice AS old_price, c.unitprice AS current_price, (old.unitprice - c.unitprice)::DOUBLE AS drop_diff
FROM current_products c JOIN old USING (stockcode)
WHERE old.unitprice > c.unitprice
QUALIFY rank <= 3
