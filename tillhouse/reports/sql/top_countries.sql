-- uses: customers_per_country
SELECT * FROM customers_per_country
WHERE count_of_customers IN (SELECT DISTINCT count_of_customers FROM customers_per_country ORDER BY 1 DESC LIMIT 10)
