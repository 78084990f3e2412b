SELECT
    * REPLACE (
        lpad(customer_zip_code_prefix, greatest(5, length(customer_zip_code_prefix))::INT, '0')
            AS customer_zip_code_prefix
    ),
    count(*) OVER (PARTITION BY customer_unique_id) > 1 AS is_repeat_customer
FROM raw_customers
