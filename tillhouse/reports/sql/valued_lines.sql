-- uses: current_products, stored_customers
SELECT f.*, invoicedate::DATE AS invoice_day, date_trunc('month', invoicedate)::DATE AS invoice_month,
    quantity::DECIMAL(20, 0) * unitprice AS amount, country, region
FROM order_fact f JOIN current_products USING (stockcode) LEFT JOIN stored_customers USING (customerid)
