-- uses: order_lines, current_products
SELECT stockcode, date_trunc('month', invoice_ts)::DATE AS invoice_month,
    coalesce(sum(units) FILTER (units > 0), 0)::BIGINT AS sold_units,
    coalesce(-sum(units) FILTER (units < 0), 0)::BIGINT AS returned_units,
    sum(units::DECIMAL(20, 0) * unitprice)::DOUBLE AS net_revenue,
    returned_units / nullif(sold_units, 0) AS return_rate
FROM order_lines JOIN current_products USING (stockcode) SEMI JOIN customer_dim USING (customerid)
WHERE units <> 0 AND invoice_ts IS NOT NULL
GROUP BY 1, 2
