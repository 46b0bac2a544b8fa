WITH visits AS (
    SELECT customerid, date_trunc('month', invoicedate)::DATE AS month,
        min(month) OVER (PARTITION BY customerid) AS cohort_month, max(month) OVER () AS last_month
    FROM order_fact
    WHERE invoicedate IS NOT NULL
), cells AS (
    SELECT cohort_month, count(DISTINCT customerid) AS cohort_size,
        unnest(generate_series(0, date_diff('month', cohort_month, last_month)))::INTEGER AS months_since
    FROM visits
    GROUP BY cohort_month, last_month
)
SELECT c.cohort_month, months_since, cohort_size, count(DISTINCT customerid) AS active_customers,
    active_customers / cohort_size AS retention
FROM cells c LEFT JOIN visits v
    ON v.cohort_month = c.cohort_month AND date_diff('month', v.cohort_month, v.month) = months_since
GROUP BY c.cohort_month, months_since, cohort_size
