SELECT *,
    coalesce(regexp_matches(stockcode, '[0-9]{5}'), false) AS good_code,
    coalesce(regexp_matches(description, '[A-Z0-9]') AND NOT regexp_matches(description, '[a-z]'), false)
        AS good_text,
    replace(trim(description, ' '), '"', '') AS cleaned,
    CASE WHEN regexp_full_match(trim(unitprice, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
        THEN try_cast(try_cast(trim(unitprice, ' ') AS DECIMAL(38, 3)) AS DECIMAL(10, 3))
    END AS price
FROM (SELECT delivery_date, nullif(COLUMNS(* EXCLUDE delivery_date), '') FROM product_feed)
