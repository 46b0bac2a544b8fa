-- uses: valued_lines
WITH billed AS (
    SELECT country, (round(sum(amount), 2) * 100)::HUGEINT AS cents
    FROM valued_lines
    WHERE country IS NOT NULL
    GROUP BY customerid, country
), countries AS (
    SELECT country, sum(cents) AS cents, (SELECT sum(cents) FROM billed) AS total FROM billed GROUP BY country
)
SELECT country, cents / 100 AS revenue_contribution, total / 100 AS total_revenue,
    ((cents * 200000 + total) // nullif(2 * total, 0)) / 1000 AS contribution_percentage
FROM countries
