-- uses: code_descriptions
WITH RECURSIVE successors AS (
    SELECT stockcode, nullif(max(owner), stockcode) AS successor
    FROM (SELECT stockcode, max(stockcode) OVER (PARTITION BY description) AS owner FROM code_descriptions)
    GROUP BY stockcode
), walks AS (
    SELECT *, stockcode AS final_code, 0 AS hops FROM successors
    UNION ALL
    SELECT w.stockcode, w.successor, s.successor, hops + 1
    FROM walks w JOIN successors s ON s.stockcode = w.final_code
    WHERE s.successor IS NOT NULL
)
SELECT * FROM walks QUALIFY hops = max(hops) OVER (PARTITION BY stockcode)
