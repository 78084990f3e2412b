SELECT
    customer_unique_id,
    count(*) AS order_count,
    min(order_purchase_timestamp) AS first_purchase,
    max(order_purchase_timestamp) AS last_purchase,
    coalesce(sum(total_price), 0)::DECIMAL(28, 2) AS revenue,
    floor(epoch(max(last_purchase) OVER () - last_purchase) / 86400)::BIGINT AS recency_days,
    first(customer_state ORDER BY order_purchase_timestamp DESC, order_id DESC) AS latest_state
FROM fact_orders
JOIN raw_customers USING (customer_id)
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY customer_unique_id
