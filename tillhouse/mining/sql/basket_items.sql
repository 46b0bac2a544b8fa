SELECT DISTINCT invoiceno, stockcode FROM order_fact WHERE invoiceno IS NOT NULL
