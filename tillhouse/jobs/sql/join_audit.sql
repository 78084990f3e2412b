SELECT
    gold_table,
    matched_table,
    (SELECT row_count FROM layer_row_counts WHERE table_name = grain) AS rows_before,
    (SELECT row_count FROM layer_row_counts WHERE table_name = gold_table) AS rows_after,
    unmatched_rows
FROM (
    SELECT 'dim_customers', 'clean_geolocation', 'clean_customers', count(*)
    FROM dim_customers
    ANTI JOIN clean_geolocation
        ON customer_zip_code_prefix = clean_geolocation.geolocation_zip_code_prefix
    UNION ALL
    SELECT 'dim_products', 'clean_category_translation', 'clean_products', count(*)
    FROM dim_products
    ANTI JOIN clean_category_translation USING (product_category_name)
    UNION ALL
    SELECT 'fact_orders', 'clean_order_items', 'clean_orders', count(*)
    FROM fact_orders
    ANTI JOIN clean_order_items USING (order_id)
    UNION ALL
    SELECT 'fact_orders', 'clean_payments', 'clean_orders', count(*)
    FROM fact_orders
    ANTI JOIN clean_payments USING (order_id)
    UNION ALL
    SELECT 'fact_orders', 'clean_reviews', 'clean_orders', count(*)
    FROM fact_orders
    ANTI JOIN clean_reviews USING (order_id)
    UNION ALL
    SELECT 'fact_order_items', 'clean_orders', 'clean_order_items', count(*)
    FROM fact_order_items
    ANTI JOIN clean_orders USING (order_id)
    UNION ALL
    SELECT 'fact_order_items', 'clean_products', 'clean_order_items', count(*)
    FROM fact_order_items
    ANTI JOIN clean_products USING (product_id)
    UNION ALL
    SELECT 'fact_order_items', 'clean_sellers', 'clean_order_items', count(*)
    FROM fact_order_items
    ANTI JOIN clean_sellers USING (seller_id)
) matches (gold_table, matched_table, grain, unmatched_rows)
