WITH RECURSIVE spokes AS (
    SELECT customerid AS a,
        CASE WHEN invoiceno IS NULL THEN customerid ELSE min(customerid) OVER (PARTITION BY invoiceno) END AS b
    FROM order_fact
), links AS (
    SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
), reached (origin, customerid) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a
    UNION
    SELECT origin, b FROM reached JOIN links ON a = customerid
)
SELECT customerid, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customerid
