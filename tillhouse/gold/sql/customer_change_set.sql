-- uses: customer_first_load, stored_customers
SELECT customerid,
    CASE
        WHEN s.country IS NULL THEN 'new'
        WHEN d.country <> s.country THEN 'moved'
        WHEN d.country_code <> s.country_code OR d.region <> s.region THEN 'recoded'
        ELSE 'unchanged'
    END AS change,
    d.country, s.country AS old_country
FROM customer_first_load d LEFT JOIN stored_customers s USING (customerid)
