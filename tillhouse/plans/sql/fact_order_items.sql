SELECT clean_order_items.*, customer_id, product_category_name, seller_city, seller_state
FROM clean_order_items
LEFT JOIN clean_orders USING (order_id)
LEFT JOIN clean_products USING (product_id)
LEFT JOIN clean_sellers USING (seller_id)
