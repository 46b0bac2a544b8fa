-- uses: order_gold_load
SELECT merged.*, f.quantity AS stored_quantity, f.invoicedate AS stored_invoicedate
FROM (FROM order_gold_load EXCEPT FROM order_fact) merged
LEFT JOIN order_fact f ON f.invoiceno IS NOT DISTINCT FROM merged.invoiceno
    AND f.stockcode = merged.stockcode AND f.customerid = merged.customerid
