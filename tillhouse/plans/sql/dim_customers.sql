SELECT *
FROM clean_customers
LEFT JOIN clean_geolocation ON customer_zip_code_prefix = geolocation_zip_code_prefix
