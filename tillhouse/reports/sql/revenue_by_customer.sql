-- uses: valued_lines
SELECT customerid, country, count(DISTINCT invoiceno) AS invoices, sum(quantity)::BIGINT AS units,
    round(sum(amount), 2)::DOUBLE AS revenue,
    (dense_rank() OVER (PARTITION BY country ORDER BY round(sum(amount), 2) DESC))::INTEGER AS country_rank
FROM valued_lines
WHERE country IS NOT NULL
GROUP BY customerid, country
