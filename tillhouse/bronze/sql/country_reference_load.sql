WITH fields AS (
    SELECT [doc -> '$.name.common', doc -> '$.cca3', doc -> '$.continents[0]'] AS found
    FROM (SELECT CASE WHEN json_valid(doc) THEN doc END AS doc FROM country_docs)
), texts AS (
    SELECT [CASE WHEN json_type(f) = 'VARCHAR' THEN nullif(replace(f ->> '$', '"', ''), '') END FOR f IN found] AS t
    FROM fields
)
SELECT t[1] AS country, t[2] AS country_code, t[3] AS region
FROM texts
WHERE list_count(t) = 3
QUALIFY row_number() OVER (PARTITION BY t[1] ORDER BY t[2], t[3]) = 1
