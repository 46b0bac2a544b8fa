-- uses: cleansed_products
WITH first_changes AS (
    SELECT stockcode, min(delivery_date) AS changed_on
    FROM cleansed_products
    ANTI JOIN (FROM product_dim WHERE eff_end_date = DATE '2099-12-31') USING (stockcode, description, unitprice)
    GROUP BY ALL
), changes AS (
    FROM cleansed_products JOIN first_changes USING (stockcode)
    WHERE delivery_date >= changed_on
    QUALIFY (description, unitprice) IS DISTINCT FROM
        lag((description, unitprice)) OVER (PARTITION BY stockcode ORDER BY delivery_date)
)
SELECT stockcode, description, unitprice, delivery_date AS eff_start_date,
    lead(delivery_date, 1, DATE '2099-12-31') OVER (PARTITION BY stockcode ORDER BY delivery_date) AS eff_end_date
FROM changes
UNION
SELECT stockcode, description, unitprice, eff_start_date,
    CASE WHEN eff_end_date = DATE '2099-12-31' THEN coalesce(changed_on, eff_end_date) ELSE eff_end_date END
FROM product_dim LEFT JOIN first_changes USING (stockcode)
