-- uses: judged_lines
SELECT invoiceno, stockcode, customerid, sum(units)::BIGINT AS quantity, any_value(invoice_ts) AS invoicedate
FROM judged_lines l
WHERE reason IS NULL
GROUP BY invoiceno, stockcode, customerid, l.invoicedate
