-- uses: stored_customers, country_reference_load
SELECT *, 'unlisted' AS status FROM stored_customers ANTI JOIN country_reference_load USING (country)
UNION ALL
SELECT *, 'unchanged' FROM stored_customers SEMI JOIN country_reference_load USING (country, country_code, region)
UNION ALL
SELECT customerid, country, r.country_code, r.region, record_insert_date, DATE '2024-01-01', 'refreshed'
FROM stored_customers s JOIN country_reference_load r USING (country)
WHERE s.country_code <> r.country_code OR s.region <> r.region
