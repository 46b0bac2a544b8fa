SELECT delivery_date, nullif(customerid, '') AS customerid, nullif(country, '') AS country,
    nullif(trim(customerid, ' '), '') AS id,
    nullif(trim(country, ' '), '') AS spelled,
    CASE spelled
        WHEN 'EIRE' THEN 'Ireland' WHEN 'USA' THEN 'United States' WHEN 'RSA' THEN 'South Africa' ELSE spelled
    END AS full_name
FROM customer_feed
