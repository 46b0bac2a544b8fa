-- uses: judged_lines
WITH windows AS (
    SELECT invoice_ts::DATE - unnest(range(7))::INTEGER AS window_start, stockcode, units AS sold
    FROM judged_lines
    WHERE reason IS NULL AND invoice_ts IS NOT NULL
)
SELECT window_start, stockcode, sum(sold)::BIGINT AS units,
    (dense_rank() OVER (PARTITION BY window_start ORDER BY sum(sold) DESC))::INTEGER AS rank
FROM windows
GROUP BY window_start, stockcode
QUALIFY rank <= 10
