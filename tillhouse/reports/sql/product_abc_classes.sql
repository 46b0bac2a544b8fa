-- uses: valued_lines
WITH codes AS (
    SELECT stockcode, coalesce(sum(amount), 0) AS amount
    FROM current_products LEFT JOIN valued_lines USING (stockcode)
    GROUP BY stockcode
), ordered AS (
    SELECT *, row_number() OVER best_first AS position, sum(amount) OVER best_first AS through,
        sum(amount) OVER () AS total
    FROM codes
    WINDOW best_first AS (ORDER BY amount DESC, stockcode)
)
SELECT stockcode, amount::DOUBLE AS revenue, position,
    through::DOUBLE / nullif(total, 0)::DOUBLE AS cumulative_share,
    CASE WHEN through - amount < total * 0.80 THEN 'A' WHEN through - amount < total * 0.95 THEN 'B' ELSE 'C' END
        AS abc_class
FROM ordered
