SELECT
    date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
    count(*) FILTER (NOT updated) AS orders_before,
    count(*) FILTER (updated) AS orders_after,
    coalesce(sum(total_price) FILTER (updated), 0)::DECIMAL(28, 2) AS revenue_after,
    bool_or(order_id IN (SELECT order_id FROM order_updates)) AS rewritten
FROM (
    SELECT order_id, order_purchase_timestamp, false AS updated FROM clean_orders
    UNION ALL
    SELECT order_id, order_purchase_timestamp, true FROM current_orders
)
LEFT JOIN (
    SELECT order_id, sum(price) AS total_price FROM raw_order_items GROUP BY order_id
) USING (order_id)
GROUP BY purchase_month
