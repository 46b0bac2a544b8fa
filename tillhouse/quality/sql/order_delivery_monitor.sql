-- uses: order_rows
WITH deliveries AS (
    SELECT invoice_ts, date_trunc('hour', delivered_at) AS delivery_hour,
        min(delivery_hour) OVER (PARTITION BY invoiceno, stockcode, quantity, invoicedate, customerid) AS first_hour
    FROM order_rows
), hours AS (
    SELECT unnest(generate_series(min(delivery_hour), max(delivery_hour), INTERVAL 1 HOUR)) AS delivery_hour
    FROM deliveries
)
SELECT delivery_hour, count(first_hour) AS row_count,
    count(*) FILTER (first_hour < delivery_hour) AS resent_rows,
    count(first_hour) FILTER (invoice_ts IS NULL) AS unreadable_times,
    count(*) FILTER (invoice_ts < delivery_hour - INTERVAL 2 HOURS) AS late_rows,
    count(*) FILTER (invoice_ts > delivery_hour) AS future_rows
FROM hours LEFT JOIN deliveries USING (delivery_hour)
GROUP BY delivery_hour
