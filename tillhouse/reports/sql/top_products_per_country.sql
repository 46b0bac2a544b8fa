-- uses: valued_lines
SELECT country, invoice_month, stockcode, sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS revenue,
    (dense_rank() OVER (PARTITION BY country, invoice_month ORDER BY sum(amount) DESC))::INTEGER AS rank
FROM valued_lines
WHERE country IS NOT NULL AND invoicedate IS NOT NULL
GROUP BY country, invoice_month, stockcode
QUALIFY rank <= 3
