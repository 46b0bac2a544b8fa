-- uses: order_lines, customer_silver_load, cleansed_products
WITH known AS (
    SELECT *, first_delivered_at::DATE AS arrived_on,
        CASE WHEN customerid IN (SELECT customerid FROM customer_dim) THEN DATE '0001-01-01'
            ELSE (SELECT min(delivery_date) FROM customer_silver_load c WHERE c.customerid = l.customerid)
        END AS customer_on,
        CASE WHEN stockcode IN (SELECT stockcode FROM product_dim WHERE eff_end_date = DATE '2099-12-31')
            THEN DATE '0001-01-01'
            ELSE (SELECT min(delivery_date) FROM cleansed_products p WHERE p.stockcode = l.stockcode)
        END AS product_on
    FROM order_lines l
    WHERE units > 0 AND customerid IS NOT NULL AND stockcode IS NOT NULL
)
SELECT invoiceno, stockcode, quantity, invoicedate, customerid, arrived_on,
    CASE WHEN product_on <= arrived_on THEN 'customer' WHEN customer_on <= arrived_on THEN 'product' ELSE 'both' END
        AS waiting_for,
    CASE WHEN customer_on > product_on THEN customer_on WHEN customer_on <= product_on THEN product_on END
        AS released_on
FROM known
WHERE (customer_on <= arrived_on AND product_on <= arrived_on) IS NOT TRUE
