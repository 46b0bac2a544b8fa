WITH numbered AS (
    SELECT *, row_number() OVER () AS id FROM (SELECT *, count(*) AS copies FROM product_dim GROUP BY ALL)
), covering AS (
    FROM numbered WHERE eff_start_date < eff_end_date
), overlapping AS (
    SELECT a.id FROM covering a SEMI JOIN covering b
        ON a.stockcode = b.stockcode AND a.id <> b.id
        AND a.eff_start_date < b.eff_end_date AND b.eff_start_date < a.eff_end_date
), gaps AS (
    SELECT a.stockcode, greatest(a.eff_start_date - max(b.eff_end_date), 0) AS days
    FROM covering a JOIN covering b ON a.stockcode = b.stockcode AND b.eff_start_date < a.eff_start_date
    GROUP BY a.stockcode, a.eff_start_date
), counted AS (
    SELECT stockcode, count(*) AS versions, sum(copies - 1)::BIGINT AS repeated_rows,
        count(*) FILTER (eff_end_date = DATE '2099-12-31') AS open_versions,
        count(*) FILTER (id IN (FROM overlapping)) AS overlapping_versions,
        (SELECT coalesce(sum(days), 0)::BIGINT FROM gaps WHERE gaps.stockcode = numbered.stockcode) AS gap_days
    FROM numbered
    GROUP BY stockcode
)
SELECT *, open_versions = 1 AND repeated_rows = 0 AND overlapping_versions = 0 AND gap_days = 0 AS sound
FROM counted
