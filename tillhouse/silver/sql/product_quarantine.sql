-- uses: product_rows
WITH checked AS (
    SELECT *,
        CASE
            WHEN NOT good_code THEN 'bad_code'
            WHEN unitprice IS NULL THEN 'missing_price'
            WHEN NOT good_text THEN 'bad_description'
        END AS flaw
    FROM product_rows
), owned AS (
    SELECT *,
        coalesce(flaw, CASE WHEN stockcode < max(stockcode) OVER (PARTITION BY flaw, delivery_date, cleaned)
            THEN 'description_taken' END) AS loss
    FROM checked
), judged AS (
    SELECT *,
        CASE
            WHEN loss IS NOT NULL THEN loss
            WHEN rank() OVER (PARTITION BY loss, delivery_date, stockcode ORDER BY cleaned, price NULLS LAST) > 1
                THEN 'code_repeated'
            WHEN price IS NULL OR price <= 0 THEN 'bad_price'
        END AS reason
    FROM owned
)
SELECT delivery_date, stockcode, description, unitprice, reason, count(*) AS copies
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
