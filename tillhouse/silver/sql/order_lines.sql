-- uses: order_rows
SELECT invoiceno, stockcode, quantity, invoicedate, customerid, units, invoice_ts,
    count(*) AS copies, min(delivered_at) AS first_delivered_at
FROM order_rows
GROUP BY ALL
