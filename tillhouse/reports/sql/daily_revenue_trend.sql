-- uses: valued_lines
WITH lines AS (
    FROM valued_lines WHERE country IS NOT NULL AND invoicedate IS NOT NULL
), calendar AS (
    SELECT generate_series(min(invoice_day), max(invoice_day), INTERVAL 1 DAY) FROM lines
), daily AS (
    SELECT country, invoice_day, coalesce(sum(amount), 0) AS amount
    FROM (SELECT country, unnest((FROM calendar))::DATE AS invoice_day FROM (SELECT DISTINCT country FROM lines))
    LEFT JOIN lines USING (country, invoice_day)
    GROUP BY ALL
)
SELECT country, invoice_day, amount::DOUBLE AS revenue,
    (sum(amount) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING))::DOUBLE AS revenue_7d,
    (sum(amount) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING))::DOUBLE AS revenue_28d,
    (sum(amount) OVER (PARTITION BY country, year(invoice_day) ORDER BY invoice_day))::DOUBLE AS revenue_ytd
FROM daily
WINDOW by_day AS (PARTITION BY country ORDER BY invoice_day)
