-- uses: last_month_price_versions, current_products
WITH old AS (
    FROM last_month_price_versions
    WHERE eff_end_date < DATE '2099-12-31'
    QUALIFY rank() OVER (ORDER BY eff_end_date DESC) = 1
), scored AS (
    SELECT stockcode, description, c.unitprice - coalesce(min(old.unitprice), 0) AS difference
    FROM current_products c
    SEMI JOIN last_month_price_versions USING (stockcode)
    LEFT JOIN old USING (stockcode, description)
    GROUP BY stockcode, description, c.unitprice
)
SELECT (dense_rank() OVER (ORDER BY difference DESC))::INTEGER AS rank, stockcode, description,
    difference::DOUBLE AS drop_diff
FROM scored
QUALIFY rank <= 3
