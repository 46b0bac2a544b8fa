-- uses: prices_in_force
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(invoicedate)), max(invoicedate), INTERVAL 1 MONTH))::DATE
        AS price_month
    FROM order_fact
), baskets AS (
    SELECT o.day + 1 AS price_month, count(DISTINCT f.stockcode) AS products,
        sum(quantity::DECIMAL(20, 0) * n.unitprice)::DOUBLE
            / sum(quantity::DECIMAL(20, 0) * o.unitprice)::DOUBLE AS step
    FROM order_fact f
    JOIN prices_in_force o ON o.stockcode = f.stockcode AND o.day = last_day(invoicedate)
    JOIN prices_in_force n ON n.stockcode = f.stockcode AND n.day = last_day(last_day(invoicedate) + 1)
    GROUP BY 1
)
SELECT price_month, coalesce(products, 0) AS products, coalesce(step, 1) AS link,
    100 * product(coalesce(step, 1)) OVER (ORDER BY price_month) AS price_index
FROM months LEFT JOIN baskets USING (price_month)
