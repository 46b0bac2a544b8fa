-- uses: cleansed_products
WITH coded AS (
    SELECT *,
        CASE WHEN regexp_matches(stockcode, '[0-9A-Za-z]{6}') THEN stockcode[1:5] ELSE stockcode[:-2] END
            AS product_code
    FROM cleansed_products
), families AS (
    SELECT delivery_date, product_code,
        string_split(min(description), ' ') AS smallest, list(string_split(description, ' ')) AS members
    FROM coded
    GROUP BY ALL
), named AS (
    SELECT delivery_date, product_code,
        list_filter(smallest, lambda w, i:
            w <> '' AND list_position(smallest, w) = i AND list_bool_and([w IN m FOR m IN members])) AS common
    FROM families
)
SELECT coded.*, CASE WHEN len(common) > 0 THEN array_to_string(common, ' ') ELSE description END AS product_category
FROM coded JOIN named USING (delivery_date, product_code)
