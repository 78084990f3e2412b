SELECT
    date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
    customer_state,
    count(*) AS order_count,
    count(DISTINCT customer_unique_id) AS buyers
FROM clean_orders
JOIN raw_customers USING (customer_id)
WHERE order_purchase_timestamp IS NOT NULL AND customer_state IS NOT NULL
GROUP BY CUBE (purchase_month, customer_state)
