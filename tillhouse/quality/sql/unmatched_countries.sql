-- uses: customer_rows, country_reference_load
WITH unlisted AS (
    SELECT full_name AS country, count(*) AS row_count, count(DISTINCT id) AS customers,
        max(delivery_date) AS last_delivery
    FROM customer_rows
    WHERE id IS NOT NULL AND full_name IS NOT NULL AND full_name NOT IN (SELECT country FROM country_reference_load)
    GROUP BY full_name
), spellings AS (
    SELECT u.country, r.country AS suggestion,
        string_split(lower(u.country), '') AS a, string_split(lower(r.country), '') AS b,
        list_distinct(a || b) AS letters
    FROM unlisted u JOIN country_reference_load r ON abs(length(u.country) - length(r.country)) <= 2
), nearest AS (
    -- levenshtein counts bytes, so every letter is first given a character of one byte.
    SELECT country, suggestion,
        levenshtein(
            array_to_string([chr(list_position(letters, letter)) FOR letter IN a], ''),
            array_to_string([chr(list_position(letters, letter)) FOR letter IN b], '')
        )::INTEGER AS distance
    FROM spellings
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY distance, suggestion) = 1 AND distance <= 2
)
SELECT * FROM unlisted LEFT JOIN nearest USING (country)
