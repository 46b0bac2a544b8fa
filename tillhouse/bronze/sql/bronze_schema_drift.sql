WITH headers AS (
    SELECT file_name, feed,
        [translate(trim(replace(n, '"', ''), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR n IN string_split(line_text, ',')] AS given,
        list_filter(given, lambda n, i: n <> '' AND list_position(given, n) = i) AS names,
        CASE feed
            WHEN 'customer' THEN ['customerid', 'country']
            WHEN 'products' THEN ['stockcode', 'description', 'unitprice']
            WHEN 'orders' THEN ['invoiceno', 'stockcode', 'quantity', 'invoicedate', 'customerid']
            ELSE []
        END AS expected
    FROM landing_lines
    WHERE line_no = 1
)
SELECT file_name, feed,
    coalesce(array_to_string(list_sort([n FOR n IN expected IF n NOT IN names]), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort([n FOR n IN names IF n NOT IN expected]), ','), '') AS added_columns,
    [n FOR n IN names IF n IN expected] <> [n FOR n IN expected IF n IN names] AS reordered,
    (SELECT count(*) FROM landing_lines l WHERE l.file_name = h.file_name AND line_no > 1 AND line_text <> '')
        AS data_lines
FROM headers h
