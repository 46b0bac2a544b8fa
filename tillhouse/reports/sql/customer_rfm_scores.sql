-- uses: valued_lines
WITH buyers AS (
    SELECT customerid, (max(max(invoice_day)) OVER () - max(invoice_day))::INTEGER AS recency_days,
        count(DISTINCT invoiceno) AS invoices, sum(amount) AS amount, count(*) OVER () AS n
    FROM valued_lines
    WHERE invoicedate IS NOT NULL
    GROUP BY customerid
)
SELECT customerid, recency_days, invoices, amount::DOUBLE AS revenue,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // n)::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // n)::INTEGER AS m_score
FROM buyers
