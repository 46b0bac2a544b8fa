-- uses: lines_at_sale_price
WITH centred AS (
    SELECT CASE WHEN regexp_matches(stockcode, '[0-9A-Za-z]{6}') THEN stockcode[1:5] ELSE stockcode[:-2] END
            AS product_code,
        ln(unitprice) - avg(ln(unitprice)) OVER of_code AS x,
        ln(quantity) - avg(ln(quantity)) OVER of_code AS y,
        min(unitprice) OVER of_code < max(unitprice) OVER of_code AS repriced
    FROM lines_at_sale_price
    WHERE unitprice IS NOT NULL
    WINDOW of_code AS (PARTITION BY stockcode)
)
SELECT product_code, count(*) AS line_count, sum(x * y) / sum(x * x) AS elasticity
FROM centred
GROUP BY product_code
HAVING count(*) >= 30 AND bool_or(repriced)
