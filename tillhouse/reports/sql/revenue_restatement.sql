-- uses: valued_lines, prices_in_force
SELECT invoice_month, country, count(*) AS line_count,
    sum(quantity::DECIMAL(20, 0) * unitprice)::DOUBLE AS revenue_at_sale,
    sum(amount)::DOUBLE AS revenue_at_current,
    sum(amount - quantity::DECIMAL(20, 0) * unitprice)::DOUBLE AS difference
FROM valued_lines l JOIN prices_in_force p ON p.stockcode = l.stockcode AND p.day = l.invoice_day
WHERE country IS NOT NULL
GROUP BY ALL
