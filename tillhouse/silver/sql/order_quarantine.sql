-- uses: judged_lines
SELECT invoiceno, stockcode, quantity, invoicedate, customerid, reason, copies, first_delivered_at
FROM judged_lines
WHERE reason IS NOT NULL
