WITH split AS (
    SELECT *,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') AS well_formed,
        [nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)] AS fields
    FROM landing_lines
), paired AS (
    SELECT l.file_name, l.line_no, l.feed,
        NOT coalesce(l.well_formed AND h.well_formed AND len(l.fields) = len(h.fields), false) AS malformed,
        CASE WHEN NOT malformed THEN l.fields END AS v,
        [translate(trim(n, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR n IN h.fields] AS names
    FROM split l LEFT JOIN (FROM split WHERE line_no = 1) h USING (file_name)
    WHERE l.line_no > 1 AND l.line_text <> ''
)
SELECT file_name, line_no, feed, malformed,
    v[list_position(names, 'invoiceno')] AS invoiceno,
    v[list_position(names, 'stockcode')] AS stockcode,
    v[list_position(names, 'quantity')] AS quantity,
    v[list_position(names, 'invoicedate')] AS invoicedate,
    v[list_position(names, 'customerid')] AS customerid,
    v[list_position(names, 'country')] AS country,
    v[list_position(names, 'description')] AS description,
    v[list_position(names, 'unitprice')] AS unitprice
FROM paired
