-- uses: judged_lines
SELECT invoiceno, stockcode, sum(units)::BIGINT AS quantity, invoicedate, customerid
FROM judged_lines
WHERE reason IS NULL
GROUP BY invoiceno, stockcode, invoicedate, customerid
