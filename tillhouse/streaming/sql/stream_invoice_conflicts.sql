-- uses: order_rows
WITH sightings AS (
    SELECT invoiceno, customerid, min(delivered_at) AS seen_at
    FROM order_rows
    WHERE invoiceno IS NOT NULL AND customerid IS NOT NULL
    GROUP BY ALL
)
SELECT invoiceno, lag(customerid) OVER in_order AS first_customerid, customerid AS second_customerid,
    lag(seen_at) OVER in_order AS first_seen_at, seen_at AS detected_at
FROM sightings
WINDOW in_order AS (PARTITION BY invoiceno ORDER BY seen_at, customerid)
QUALIFY row_number() OVER in_order = 2
