WITH kept AS (
    SELECT *, max(eff_start_date) FILTER (eff_end_date > DATE '2023-12-26') OVER (PARTITION BY stockcode) AS latest
    FROM product_dim
    WHERE eff_start_date <= DATE '2023-12-26'
)
SELECT DISTINCT stockcode, description, unitprice, eff_start_date,
    CASE
        WHEN eff_end_date <= DATE '2023-12-26' THEN eff_end_date
        WHEN eff_start_date = latest THEN DATE '2099-12-31'
        ELSE latest
    END AS eff_end_date
FROM kept
