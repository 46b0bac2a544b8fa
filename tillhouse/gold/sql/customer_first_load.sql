-- uses: customer_silver_load
SELECT customerid, country, country_code, region,
    min(delivery_date) OVER (PARTITION BY customerid) AS record_insert_date, delivery_date AS record_update_date
FROM customer_silver_load
QUALIFY delivery_date = max(delivery_date) OVER (PARTITION BY customerid)
