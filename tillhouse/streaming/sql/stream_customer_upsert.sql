-- uses: customer_gold_load
SELECT * FROM customer_gold_load
