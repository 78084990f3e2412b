SELECT
    CASE
        WHEN fact_orders.order_id IS NULL THEN 'unknown'
        WHEN order_purchase_timestamp IS NULL THEN 'undated'
        ELSE 'dated'
    END AS order_dating,
    product_category_name IS NOT NULL AS has_category,
    count(*) AS line_count,
    coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue
FROM fact_order_items
LEFT JOIN fact_orders USING (order_id)
GROUP BY ALL
