-- uses: order_lines
SELECT invoiceno, stockcode, customerid, invoice_ts, units > 0 AS is_sale, abs(sum(units))::BIGINT AS size
FROM order_lines
WHERE units <> 0 AND COLUMNS(['invoiceno', 'stockcode', 'customerid', 'invoice_ts']) IS NOT NULL
GROUP BY ALL
