-- uses: customer_silver_load, stored_customers
WITH states AS (
    SELECT *, NULL::DATE AS step FROM stored_customers
    UNION ALL
    SELECT customerid, country, country_code, region, delivery_date, delivery_date, delivery_date
    FROM customer_silver_load
), changes AS (
    SELECT * REPLACE (first_value(record_insert_date) OVER in_order AS record_insert_date)
    FROM states
    WINDOW in_order AS (PARTITION BY customerid ORDER BY step NULLS FIRST)
    QUALIFY [country, country_code, region] IS DISTINCT FROM lag([country, country_code, region]) OVER in_order
)
SELECT * EXCLUDE step FROM changes
QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY step DESC NULLS LAST) = 1
