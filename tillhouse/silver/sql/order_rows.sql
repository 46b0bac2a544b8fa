SELECT *,
    CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
        THEN try_cast(split_part(trim(quantity, ' '), '.', 1) AS INTEGER)
    END AS units,
    CASE WHEN regexp_full_match(invoicedate, ' *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} ([01]?[0-9]|2[0-3]):[0-5][0-9] *')
            AND invoicedate NOT LIKE '%/0000 %'
        THEN try_strptime(trim(invoicedate, ' '), '%m/%d/%Y %H:%M')
    END AS invoice_ts
FROM (SELECT nullif(COLUMNS(* EXCLUDE delivered_at), ''), delivered_at FROM order_feed)
