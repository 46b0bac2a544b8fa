-- uses: stored_customers
SELECT country, count(*) AS count_of_customers FROM stored_customers GROUP BY ALL
