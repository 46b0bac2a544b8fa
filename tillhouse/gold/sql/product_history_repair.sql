WITH starts AS (
    SELECT *, max(eff_end_date) OVER (PARTITION BY stockcode) AS last_end
    FROM product_dim
    QUALIFY row_number() OVER (PARTITION BY stockcode, eff_start_date ORDER BY unitprice, description) = 1
), changes AS (
    FROM starts
    QUALIFY (description, unitprice) IS DISTINCT FROM
        lag((description, unitprice)) OVER (PARTITION BY stockcode ORDER BY eff_start_date)
)
SELECT stockcode, description, unitprice, eff_start_date,
    coalesce(lead(eff_start_date) OVER (PARTITION BY stockcode ORDER BY eff_start_date), last_end) AS eff_end_date
FROM changes
