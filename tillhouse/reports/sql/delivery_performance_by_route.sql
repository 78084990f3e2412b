SELECT
    seller_state,
    customer_state,
    count(*) AS order_count,
    avg(days) AS mean_days,
    quantile_cont(days, 0.5) AS median_days,
    quantile_cont(days, 0.9) AS p90_days,
    count(*) FILTER (late) AS late_orders
FROM (
    SELECT DISTINCT
        order_id,
        seller_state,
        customer_state,
        floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400) AS days,
        order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late
    FROM clean_orders
    JOIN raw_order_items USING (order_id)
    JOIN raw_sellers USING (seller_id)
    JOIN raw_customers USING (customer_id)
)
WHERE days IS NOT NULL AND seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY ALL
