-- uses: order_silver_load
WITH valid AS (
    FROM order_lines WHERE units > 0 AND customerid IS NOT NULL
), stages (stage_no, stage, row_count) AS (
    SELECT 1, 'input', count(*) FROM order_feed
    UNION ALL SELECT 2, 'valid', count(*) FROM order_rows WHERE units > 0 AND customerid IS NOT NULL
    UNION ALL SELECT 3, 'distinct', count(*) FROM valid
    UNION ALL SELECT 4, 'known_customer', count(*) FROM valid SEMI JOIN customer_dim USING (customerid)
    UNION ALL SELECT 5, 'current_product', count(*) FROM judged_lines WHERE reason IS NULL
    UNION ALL SELECT 6, 'aggregated', count(*) FROM order_silver_load
)
SELECT *, coalesce(lag(row_count) OVER (ORDER BY stage_no) - row_count, 0) AS removed FROM stages
