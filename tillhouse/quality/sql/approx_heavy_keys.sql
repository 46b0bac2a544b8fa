SELECT column_name, value, count(*) AS estimated_rows, (SELECT count(*) FROM order_feed) AS total_rows
FROM (
    SELECT 'customerid' AS column_name, customerid AS value FROM order_feed
    UNION ALL SELECT 'stockcode', stockcode FROM order_feed
)
WHERE value <> ''
GROUP BY column_name, value
HAVING count(*) * 200 >= (SELECT count(*) FROM order_feed)
