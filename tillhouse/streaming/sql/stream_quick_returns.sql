-- uses: sales_and_returns
SELECT r.invoiceno, stockcode, customerid, r.invoice_ts AS returned_at, r.size AS returned_units,
    max(s.invoice_ts) AS last_sold_at, sum(s.size)::BIGINT AS sold_units
FROM sales_and_returns r JOIN sales_and_returns s USING (stockcode, customerid)
WHERE NOT r.is_sale AND s.is_sale AND s.invoice_ts BETWEEN r.invoice_ts - INTERVAL 24 HOURS AND r.invoice_ts
GROUP BY ALL
