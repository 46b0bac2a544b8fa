-- uses: current_products
WITH coded AS (
    SELECT *,
        CASE WHEN regexp_matches(stockcode, '[0-9A-Za-z]{6}') THEN stockcode[1:5] ELSE stockcode[:-2] END
            AS product_code
    FROM current_products
)
SELECT DISTINCT product_code, word
FROM (SELECT product_code, unnest(string_split(description, ' ')) AS word FROM coded) used
WHERE word <> '' AND NOT EXISTS (
    FROM coded WHERE coded.product_code = used.product_code AND word NOT IN string_split(description, ' ')
)
