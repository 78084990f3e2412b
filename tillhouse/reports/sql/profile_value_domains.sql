SELECT column_name, value AS column_value, count(*) AS row_count
FROM raw_cells
WHERE table_name != 'raw_category_translation'
    AND column_name IN (
        'customer_state', 'seller_state', 'geolocation_state',
        'order_status', 'payment_type', 'product_category_name'
    )
GROUP BY ALL
