WITH latest AS (SELECT max(invoicedate)::DATE AS day FROM order_fact)
SELECT DISTINCT * FROM product_dim
WHERE stockcode IN (SELECT stockcode FROM order_fact WHERE invoicedate >= date_trunc('month', (FROM latest)))
    AND (eff_end_date = DATE '2099-12-31' OR (FROM latest) BETWEEN eff_start_date AND eff_end_date)
