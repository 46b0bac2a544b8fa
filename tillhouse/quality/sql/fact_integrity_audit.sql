-- uses: lines_at_sale_price, current_products
SELECT date_trunc('month', invoicedate)::DATE AS invoice_month, count(*) AS line_count,
    count(*) FILTER (invoiceno IS NULL) AS missing_invoice,
    count(*) FILTER (customerid NOT IN (SELECT customerid FROM customer_dim)) AS unknown_customer,
    count(*) FILTER (stockcode NOT IN (SELECT stockcode FROM current_products)) AS no_current_product,
    count(*) FILTER (unitprice IS NULL) AS no_version_at_sale,
    count(*) FILTER (invoiceno IN (SELECT invoiceno FROM order_fact GROUP BY 1 HAVING count(DISTINCT customerid) > 1))
        AS conflicting_invoice
FROM lines_at_sale_price
GROUP BY 1
