WITH asked AS (
    SELECT stockcode, unnest([day, last_day(day), last_day(last_day(day) + 1)]) AS day
    FROM (SELECT stockcode, invoicedate::DATE AS day FROM order_fact)
    UNION
    SELECT stockcode, unnest([day, day - 1, last_day(day), date_trunc('month', day)::DATE - 1])
    FROM (SELECT stockcode, eff_start_date AS day FROM product_dim)
)
SELECT stockcode, day, eff_start_date, unitprice
FROM asked JOIN product_dim USING (stockcode)
WHERE eff_start_date <= day AND day < eff_end_date
QUALIFY row_number() OVER (PARTITION BY stockcode, day ORDER BY eff_start_date DESC, unitprice) = 1
