-- uses: prices_in_force
SELECT f.*, eff_start_date, unitprice, quantity::DECIMAL(20, 0) * unitprice AS amount
FROM order_fact f LEFT JOIN prices_in_force p ON p.stockcode = f.stockcode AND p.day = f.invoicedate::DATE
