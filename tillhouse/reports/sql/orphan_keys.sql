SELECT relation, key_value, count(*) AS child_rows
FROM (
    SELECT 'order_customer', customer_id
    FROM clean_orders
    ANTI JOIN clean_customers USING (customer_id)
    UNION ALL
    SELECT 'item_order', order_id
    FROM clean_order_items
    ANTI JOIN clean_orders USING (order_id)
    UNION ALL
    SELECT 'item_product', product_id
    FROM clean_order_items
    ANTI JOIN clean_products USING (product_id)
    UNION ALL
    SELECT 'item_seller', seller_id
    FROM clean_order_items
    ANTI JOIN clean_sellers USING (seller_id)
    UNION ALL
    SELECT 'payment_order', order_id
    FROM clean_payments
    ANTI JOIN clean_orders USING (order_id)
    UNION ALL
    SELECT 'review_order', order_id
    FROM clean_reviews
    ANTI JOIN clean_orders USING (order_id)
    UNION ALL
    SELECT 'customer_zip', customer_zip_code_prefix
    FROM clean_customers
    ANTI JOIN clean_geolocation ON customer_zip_code_prefix = geolocation_zip_code_prefix
    UNION ALL
    SELECT 'seller_zip', seller_zip_code_prefix
    FROM clean_sellers
    ANTI JOIN clean_geolocation ON seller_zip_code_prefix = geolocation_zip_code_prefix
    UNION ALL
    SELECT 'product_category', product_category_name
    FROM clean_products
    ANTI JOIN clean_category_translation USING (product_category_name)
) orphans (relation, key_value)
GROUP BY ALL
