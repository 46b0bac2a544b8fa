-- uses: order_lines, current_products, stored_customers
SELECT date_trunc('hour', invoice_ts) AS invoice_hour, country, count(*) AS line_count,
    sum(l.units)::BIGINT AS units, sum(l.units::DECIMAL(20, 0) * unitprice)::DOUBLE AS revenue
FROM order_lines l JOIN current_products USING (stockcode) JOIN stored_customers USING (customerid)
WHERE l.units > 0 AND invoice_ts IS NOT NULL
GROUP BY 1, 2
