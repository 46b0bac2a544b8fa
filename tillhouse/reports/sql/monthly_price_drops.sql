-- uses: prices_in_force
SELECT price_month,
    (dense_rank() OVER (PARTITION BY price_month ORDER BY o.unitprice - n.unitprice DESC))::INTEGER AS rank,
    m.stockcode, o.unitprice AS old_price, n.unitprice AS new_price,
    (o.unitprice - n.unitprice)::DOUBLE AS drop_diff
FROM (SELECT DISTINCT stockcode, date_trunc('month', eff_start_date)::DATE AS price_month FROM product_dim) m
JOIN prices_in_force o ON o.stockcode = m.stockcode AND o.day = price_month - 1
JOIN prices_in_force n ON n.stockcode = m.stockcode AND n.day = last_day(price_month)
WHERE o.unitprice > n.unitprice
QUALIFY rank <= 3
