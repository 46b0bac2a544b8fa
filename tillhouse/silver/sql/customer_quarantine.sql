-- uses: customer_rows, country_reference_load
WITH judged AS (
    SELECT *,
        CASE
            WHEN id IS NULL THEN 'missing_id'
            WHEN spelled IS NULL THEN 'missing_country'
            WHEN spelled < max(spelled) OVER (PARTITION BY delivery_date, id) THEN 'outranked'
            WHEN full_name NOT IN (SELECT country FROM country_reference_load) THEN 'unknown_country'
        END AS reason
    FROM customer_rows
)
SELECT delivery_date, customerid, country, reason, count(*) AS copies
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
