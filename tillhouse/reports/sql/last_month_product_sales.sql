WITH lines AS (
    SELECT *, max(invoicedate::DATE) OVER () AS max_date FROM order_fact
), aged AS (
    SELECT *, date_diff('month', date_trunc('month', invoicedate), date_trunc('month', max_date)) AS age
    FROM lines
    WHERE day(invoicedate) <= day(max_date)
)
SELECT stockcode, max_date,
    coalesce(sum(quantity) FILTER (age = 0), 0)::BIGINT AS units,
    coalesce(sum(quantity) FILTER (age = 1), 0)::BIGINT AS previous_units,
    count(DISTINCT customerid) FILTER (age = 0) AS customers,
    (units - previous_units) / nullif(previous_units, 0) AS growth
FROM aged
WHERE age <= 1
GROUP BY stockcode, max_date
