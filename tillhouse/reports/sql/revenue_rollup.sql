-- uses: valued_lines
SELECT CASE WHEN region IS NULL THEN 'total' WHEN country IS NULL THEN 'region' ELSE 'country' END AS level,
    region, country, invoice_month, count(DISTINCT customerid) AS customers, count(DISTINCT invoiceno) AS invoices,
    sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS revenue
FROM (FROM valued_lines WHERE country IS NOT NULL AND invoicedate IS NOT NULL)
GROUP BY ROLLUP (region, country), ROLLUP (invoice_month)
HAVING count(*) > 0
