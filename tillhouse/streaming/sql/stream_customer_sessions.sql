-- uses: order_lines
WITH lines AS (
    FROM order_lines WHERE customerid IS NOT NULL AND units > 0 AND invoice_ts IS NOT NULL
), starts AS (
    SELECT customerid, invoice_ts AS session_start
    FROM (SELECT DISTINCT customerid, invoice_ts FROM lines)
    QUALIFY (invoice_ts <= lag(invoice_ts) OVER (PARTITION BY customerid ORDER BY invoice_ts) + INTERVAL 30 MINUTES)
        IS NOT TRUE
)
SELECT l.customerid, session_start, max(invoice_ts) AS session_end, count(DISTINCT invoiceno) AS invoices,
    count(*) AS line_count, sum(units)::BIGINT AS units
FROM lines l ASOF JOIN starts s ON l.customerid = s.customerid AND l.invoice_ts >= s.session_start
GROUP BY 1, 2
