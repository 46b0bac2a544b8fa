-- uses: customer_silver_load
SELECT customerid, country, country_code, region, delivery_date AS eff_start_date,
    lead(delivery_date, 1, DATE '2099-12-31') OVER (PARTITION BY customerid ORDER BY delivery_date) AS eff_end_date
FROM (
    FROM customer_silver_load
    QUALIFY country IS DISTINCT FROM lag(country) OVER (PARTITION BY customerid ORDER BY delivery_date)
)
