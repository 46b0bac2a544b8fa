-- uses: prices_in_force
WITH changes AS (
    SELECT s.stockcode, change_date, o.unitprice AS old_price, n.unitprice AS new_price
    FROM (SELECT DISTINCT stockcode, eff_start_date AS change_date FROM product_dim) s
    JOIN prices_in_force o ON o.stockcode = s.stockcode AND o.day = change_date - 1
    JOIN prices_in_force n ON n.stockcode = s.stockcode AND n.day = change_date
    WHERE o.unitprice <> n.unitprice
)
SELECT stockcode, change_date, old_price, new_price,
    coalesce(sum(quantity) FILTER (invoicedate::DATE - change_date BETWEEN -28 AND -1), 0)::BIGINT AS units_before,
    coalesce(sum(quantity) FILTER (invoicedate::DATE - change_date BETWEEN 0 AND 27), 0)::BIGINT AS units_after,
    coalesce(change_date - 28 >= (SELECT min(invoicedate)::DATE FROM order_fact)
        AND change_date + 27 <= (SELECT max(invoicedate)::DATE FROM order_fact), false) AS complete
FROM changes LEFT JOIN order_fact USING (stockcode)
GROUP BY stockcode, change_date, old_price, new_price
