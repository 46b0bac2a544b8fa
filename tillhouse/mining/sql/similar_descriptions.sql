-- uses: code_descriptions
WITH words AS (
    SELECT *, count(*) OVER (PARTITION BY description) AS size
    FROM (SELECT DISTINCT description, unnest(string_split(description, ' ')) AS word FROM code_descriptions)
    WHERE word <> ''
)
SELECT a.description AS description_a, b.description AS description_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM words a JOIN words b ON a.word = b.word AND a.description < b.description
GROUP BY a.description, b.description, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
