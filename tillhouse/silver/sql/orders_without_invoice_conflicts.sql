-- uses: order_silver_load
SELECT * FROM order_silver_load
QUALIFY invoiceno IS NULL OR count(DISTINCT customerid) OVER (PARTITION BY invoiceno) = 1
