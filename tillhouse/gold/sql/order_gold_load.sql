-- uses: silver_fact_rows
SELECT invoiceno, stockcode, customerid, sum(quantity)::BIGINT AS quantity, max(invoicedate) AS invoicedate
FROM (FROM silver_fact_rows UNION BY NAME FROM order_fact)
GROUP BY invoiceno, stockcode, customerid
