-- uses: code_descriptions
WITH RECURSIVE spokes AS (
    SELECT stockcode AS a, max(stockcode) OVER (PARTITION BY description) AS b FROM code_descriptions
), links AS (
    SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
), reached (origin, stockcode) AS (
    SELECT a, a FROM links GROUP BY a HAVING max(b) = a
    UNION
    SELECT origin, b FROM reached JOIN links ON a = stockcode
)
SELECT stockcode, max(origin) AS cluster_code, count(*) OVER (PARTITION BY max(origin)) AS cluster_size
FROM reached
GROUP BY stockcode
