-- uses: basket_items
SELECT a.stockcode, b.stockcode AS partner, count(*) AS baskets
FROM basket_items a JOIN basket_items b ON a.invoiceno = b.invoiceno AND a.stockcode <> b.stockcode
GROUP BY ALL
HAVING count(*) >= 3
