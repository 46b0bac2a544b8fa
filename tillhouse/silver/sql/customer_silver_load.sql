-- uses: customer_rows, country_reference_load
SELECT delivery_date, id AS customerid, listed.*
FROM (
    FROM customer_rows
    WHERE id IS NOT NULL AND spelled IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY delivery_date, id ORDER BY spelled DESC) = 1
) kept
JOIN country_reference_load listed ON listed.country = kept.full_name
