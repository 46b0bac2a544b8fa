-- uses: current_products
WITH coded AS (
    SELECT *,
        CASE WHEN regexp_matches(stockcode, '[0-9A-Za-z]{6}') THEN stockcode[1:5] ELSE stockcode[:-2] END
            AS product_code,
        (SELECT coalesce(sum(quantity), 0)::BIGINT FROM order_fact f WHERE f.stockcode = c.stockcode) AS sold
    FROM current_products c
), families AS (
    SELECT product_code,
        string_split(min(description), ' ') AS smallest, list(string_split(description, ' ')) AS members
    FROM coded
    GROUP BY ALL
), named AS (
    SELECT product_code,
        list_filter(smallest, lambda w, i:
            w <> '' AND list_position(smallest, w) = i AND list_bool_and([w IN m FOR m IN members])) AS common
    FROM families
)
SELECT product_code,
    CASE WHEN len(common) > 0 THEN array_to_string(common, ' ') ELSE description END AS product_category,
    count(*) AS products, sum(sold)::BIGINT AS units, sum(sold::DECIMAL(20, 0) * unitprice)::DOUBLE AS revenue
FROM coded JOIN named USING (product_code)
GROUP BY 1, 2
