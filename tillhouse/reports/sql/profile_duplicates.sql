WITH whole_rows AS (
    SELECT
        table_name,
        list(value ORDER BY column_name) AS content,
        list(value ORDER BY column_name) FILTER ((table_name || '.' || column_name) IN (
            'raw_customers.customer_id',
            'raw_geolocation.geolocation_zip_code_prefix',
            'raw_sellers.seller_id',
            'raw_category_translation.product_category_name',
            'raw_products.product_id',
            'raw_orders.order_id',
            'raw_order_items.order_id',
            'raw_order_items.order_item_id',
            'raw_payments.order_id',
            'raw_payments.payment_sequential',
            'raw_reviews.review_id'
        )) AS key
    FROM raw_cells
    GROUP BY table_name, row_no
)
SELECT
    table_name,
    sum(copies)::BIGINT AS row_count,
    sum(copies - versions)::BIGINT AS surplus_rows,
    sum(copies - 1)::BIGINT AS surplus_keys,
    count(*) FILTER (versions > 1) AS conflicting_keys
FROM (
    SELECT table_name, count(*) AS copies, count(DISTINCT content) AS versions
    FROM whole_rows
    GROUP BY table_name, key
)
GROUP BY table_name
