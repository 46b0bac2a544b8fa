-- uses: sales_and_returns
SELECT r.invoiceno, r.stockcode, r.customerid, r.invoice_ts AS returned_at, r.size AS returned_units,
    s.invoiceno AS sale_invoiceno, s.invoice_ts AS sold_at, s.size AS sold_units
FROM (FROM sales_and_returns WHERE NOT is_sale) r LEFT JOIN (FROM sales_and_returns WHERE is_sale) s
    ON s.stockcode = r.stockcode AND s.customerid = r.customerid AND s.invoice_ts <= r.invoice_ts
QUALIFY row_number() OVER (
    PARTITION BY r.invoiceno, r.stockcode, r.customerid, r.invoice_ts ORDER BY s.invoice_ts DESC, s.invoiceno DESC
) = 1
