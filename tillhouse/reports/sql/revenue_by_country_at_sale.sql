-- uses: silver_fact_rows, customer_silver_load, current_products, stored_customers
WITH placed AS (
    SELECT quantity::DECIMAL(20, 0) * unitprice AS amount,
        coalesce((
            SELECT arg_max(country, delivery_date) FROM customer_silver_load c
            WHERE c.customerid = o.customerid AND delivery_date <= o.invoicedate::DATE
        ), s.country) AS at_sale,
        coalesce((
            SELECT arg_max(country, delivery_date) FROM customer_silver_load c WHERE c.customerid = o.customerid
        ), s.country) AS latest
    FROM silver_fact_rows o JOIN current_products USING (stockcode) JOIN stored_customers s USING (customerid)
    WHERE invoicedate IS NOT NULL
)
SELECT country, sum(a)::DOUBLE AS revenue_at_sale, sum(b)::DOUBLE AS revenue_latest
FROM (SELECT at_sale, amount, 0 FROM placed UNION ALL SELECT latest, 0, amount FROM placed) roles (country, a, b)
GROUP BY ALL
