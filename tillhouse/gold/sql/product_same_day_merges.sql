-- uses: cleansed_products
WITH runs AS (
    SELECT *, delivery_date + (7 - isodow(delivery_date))::INTEGER AS run_date
    FROM cleansed_products
    QUALIFY delivery_date = max(delivery_date) OVER (PARTITION BY stockcode, run_date)
), changes AS (
    FROM runs
    QUALIFY (description, unitprice) IS DISTINCT FROM
        lag((description, unitprice)) OVER (PARTITION BY stockcode ORDER BY run_date)
)
SELECT stockcode, description, unitprice, run_date AS eff_start_date,
    lead(run_date, 1, DATE '2099-12-31') OVER (PARTITION BY stockcode ORDER BY run_date) AS eff_end_date
FROM changes
