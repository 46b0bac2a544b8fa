-- uses: basket_items
WITH pairs AS (
    SELECT invoiceno, a.stockcode AS code_1, b.stockcode AS code_2
    FROM basket_items a JOIN basket_items b USING (invoiceno)
    WHERE a.stockcode < b.stockcode
    QUALIFY count(*) OVER (PARTITION BY code_1, code_2) >= 20
), triples AS (
    SELECT a.*, b.code_2 AS code_3
    FROM pairs a JOIN pairs b USING (invoiceno, code_1)
    WHERE a.code_2 < b.code_2
    QUALIFY count(*) OVER (PARTITION BY code_1, a.code_2, code_3) >= 20
), quadruples AS (
    SELECT a.*, b.code_3 AS code_4
    FROM triples a JOIN triples b USING (invoiceno, code_1, code_2)
    WHERE a.code_3 < b.code_3
    QUALIFY count(*) OVER (PARTITION BY code_1, code_2, a.code_3, code_4) >= 20
)
SELECT code_1, code_2, code_3, code_4, set_size, count(*) AS baskets,
    count(*) / (SELECT count(DISTINCT invoiceno) FROM basket_items) AS support
FROM (
    SELECT *, 4 AS set_size FROM quadruples
    UNION ALL BY NAME SELECT *, 3 AS set_size FROM triples
    UNION ALL BY NAME SELECT *, 2 AS set_size FROM pairs
)
GROUP BY code_1, code_2, code_3, code_4, set_size
