WITH centred AS (
    SELECT *, median(quantity::DOUBLE) OVER (PARTITION BY stockcode) AS median_quantity
    FROM order_fact
    QUALIFY count(*) OVER (PARTITION BY stockcode) >= 20
)
SELECT invoiceno, stockcode, customerid, quantity, median_quantity,
    median(abs(quantity - median_quantity)) OVER (PARTITION BY stockcode) AS median_deviation
FROM centred
QUALIFY quantity > median_quantity + 20 * greatest(median_deviation, 1)
