SELECT *
FROM (
    SELECT 'clean_customers', 'silver', count(*) FROM clean_customers
    UNION ALL SELECT 'clean_geolocation', 'silver', count(*) FROM clean_geolocation
    UNION ALL SELECT 'clean_sellers', 'silver', count(*) FROM clean_sellers
    UNION ALL SELECT 'clean_category_translation', 'silver', count(*)
        FROM clean_category_translation
    UNION ALL SELECT 'clean_products', 'silver', count(*) FROM clean_products
    UNION ALL SELECT 'clean_orders', 'silver', count(*) FROM clean_orders
    UNION ALL SELECT 'clean_order_items', 'silver', count(*) FROM clean_order_items
    UNION ALL SELECT 'clean_payments', 'silver', count(*) FROM clean_payments
    UNION ALL SELECT 'clean_reviews', 'silver', count(*) FROM clean_reviews
    UNION ALL SELECT 'dim_customers', 'gold', count(*) FROM dim_customers
    UNION ALL SELECT 'dim_products', 'gold', count(*) FROM dim_products
    UNION ALL SELECT 'dim_sellers', 'gold', count(*) FROM dim_sellers
    UNION ALL SELECT 'fact_orders', 'gold', count(*) FROM fact_orders
    UNION ALL SELECT 'fact_order_items', 'gold', count(*) FROM fact_order_items
) counts (table_name, layer, row_count)
