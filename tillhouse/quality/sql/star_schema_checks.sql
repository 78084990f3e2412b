-- Checks on the schema hold by construction. Descriptions are free text and left out.
SELECT *, if(violations = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT 46, 'dim_customers', count(*) - count(DISTINCT row(customer_id)) FROM dim_customers
    UNION ALL
    SELECT 47, 'fact_orders', count(*) - count(DISTINCT row(order_id)) FROM fact_orders
    UNION ALL
    SELECT 48, 'fact_orders', abs(count(*) - (SELECT count(*) FROM clean_orders)) FROM fact_orders
    UNION ALL
    SELECT 49, 'fact_orders',
        count(*) FILTER (customer_id IS NULL OR customer_id NOT IN (
            SELECT customer_id FROM dim_customers
        ))
    FROM fact_orders
    UNION ALL
    SELECT 50, 'fact_orders', count(*) FILTER (total_price < 0) FROM fact_orders
    UNION ALL
    SELECT 51, 'fact_orders', count(*) FILTER (total_freight < 0) FROM fact_orders
    UNION ALL
    SELECT 52, 'fact_orders', count(*) FILTER (total_payment_value < 0) FROM fact_orders
    UNION ALL
    SELECT 53, 'dim_products', count(*) - count(DISTINCT row(product_id)) FROM dim_products
    UNION ALL
    SELECT 54, 'dim_products', count(*) FILTER (product_category_name_english IS NULL)
    FROM dim_products
    UNION ALL
    SELECT 55, 'dim_sellers', count(*) - count(DISTINCT row(seller_id)) FROM dim_sellers
    UNION ALL
    SELECT 56, 'fact_order_items', abs(count(*) - (SELECT count(*) FROM clean_order_items))
    FROM fact_order_items
    UNION ALL
    SELECT 57, 'fact_order_items',
        count(*) FILTER (customer_id IS NULL OR customer_id NOT IN (
            SELECT customer_id FROM dim_customers
        ))
    FROM fact_order_items
    UNION ALL
    SELECT 58, 'fact_order_items',
        count(*) FILTER (seller_id IS NULL OR seller_id NOT IN (
            SELECT seller_id FROM dim_sellers
        ))
    FROM fact_order_items
    UNION ALL
    SELECT 59, 'fact_order_items', count(*) FILTER (price IS NULL OR price <= 0)
    FROM fact_order_items
    UNION ALL
    SELECT 60, 'fact_order_items', count(*) FILTER (freight_value IS NULL OR freight_value < 0)
    FROM fact_order_items
) checks (check_no, table_name, violations)
