SELECT
    grouping(purchase_month, customer_state, category)::INT AS rolled_up,
    purchase_month,
    customer_state,
    category,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue,
    coalesce(sum(freight_value), 0)::DECIMAL(28, 2) AS freight
FROM (
    SELECT
        *,
        date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
        product_category_name_english AS category
    FROM clean_order_items
    LEFT JOIN clean_orders USING (order_id)
    LEFT JOIN clean_customers USING (customer_id)
    LEFT JOIN dim_products USING (product_id)
)
GROUP BY CUBE (purchase_month, customer_state, category)
HAVING line_count > 0
