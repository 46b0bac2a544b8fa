-- uses: product_links
SELECT stockcode, partner,
    (row_number() OVER (PARTITION BY stockcode ORDER BY baskets DESC, partner))::INTEGER AS position, baskets,
    baskets / own.n AS confidence,
    confidence / (other.n / (SELECT count(DISTINCT invoiceno) FROM basket_items)) AS lift
FROM product_links
JOIN (SELECT stockcode, count(*) AS n FROM basket_items GROUP BY ALL) own USING (stockcode)
JOIN (SELECT stockcode AS partner, count(*) AS n FROM basket_items GROUP BY ALL) other USING (partner)
QUALIFY position <= 5
