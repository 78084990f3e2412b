SELECT *
FROM clean_orders
LEFT JOIN (
    SELECT
        order_id,
        count(*) AS nums_items,
        coalesce(sum(price), 0)::DECIMAL(28, 2) AS total_price,
        coalesce(sum(freight_value), 0)::DECIMAL(28, 2) AS total_freight,
        count(DISTINCT product_id) AS nums_unique_products,
        count(DISTINCT seller_id) AS nums_unique_sellers
    FROM clean_order_items
    GROUP BY order_id
) USING (order_id)
LEFT JOIN (
    SELECT
        order_id,
        coalesce(sum(payment_value), 0)::DECIMAL(28, 2) AS total_payment_value,
        coalesce(string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type), '')
            AS payment_types,
        count(*) AS nums_payments
    FROM clean_payments
    GROUP BY order_id
) USING (order_id)
LEFT JOIN (SELECT order_id, review_score, has_comment FROM latest_reviews) USING (order_id)
