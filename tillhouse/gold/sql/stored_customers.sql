SELECT * FROM customer_dim
QUALIFY row_number() OVER (
    PARTITION BY customerid
    ORDER BY country DESC, country_code DESC, region DESC, record_insert_date DESC, record_update_date DESC
) = 1
