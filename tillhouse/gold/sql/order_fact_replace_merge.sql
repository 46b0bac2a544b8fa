-- uses: silver_fact_rows
WITH batch AS (
    SELECT invoiceno, stockcode, customerid, sum(quantity)::BIGINT AS quantity, max(invoicedate) AS invoicedate
    FROM silver_fact_rows
    GROUP BY invoiceno, stockcode, customerid
)
SELECT coalesce(b.invoiceno, f.invoiceno) AS invoiceno,
    coalesce(b.stockcode, f.stockcode) AS stockcode,
    coalesce(b.customerid, f.customerid) AS customerid,
    coalesce(b.quantity, f.quantity) AS quantity,
    CASE WHEN b.quantity IS NULL THEN f.invoicedate ELSE b.invoicedate END AS invoicedate,
    CASE
        WHEN f.quantity IS NULL THEN 'inserted'
        WHEN b.quantity IS NULL THEN 'unchanged'
        WHEN b.quantity = f.quantity AND b.invoicedate IS NOT DISTINCT FROM f.invoicedate THEN 'unchanged'
        ELSE 'updated'
    END AS change
FROM batch b FULL JOIN order_fact f
    ON b.invoiceno IS NOT DISTINCT FROM f.invoiceno AND b.stockcode = f.stockcode AND b.customerid = f.customerid
