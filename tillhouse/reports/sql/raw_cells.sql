-- Every value of every export as text, with NaN as null.
SELECT
    table_name,
    row_no,
    column_name,
    replace(replace(lower(cell[1]), 'varchar', 'string'), 'integer', 'int') AS data_type,
    if(cell[1] = 'DOUBLE' AND cell[2] IN ('nan', '-nan'), NULL, cell[2]) AS value
FROM (
    SELECT row_number() OVER () AS row_no, * EXCLUDE (line_no)
    FROM (
        SELECT 'raw_customers' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
        FROM raw_customers
        UNION ALL BY NAME
        SELECT 'raw_geolocation' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
        FROM raw_geolocation
        UNION ALL BY NAME
        SELECT 'raw_sellers' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
        FROM raw_sellers
        UNION ALL BY NAME
        SELECT 'raw_category_translation' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
        FROM raw_category_translation
        UNION ALL BY NAME
        SELECT 'raw_products' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
        FROM raw_products
        UNION ALL BY NAME
        SELECT 'raw_orders' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
        FROM raw_orders
        UNION ALL BY NAME
        SELECT 'raw_order_items' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
        FROM raw_order_items
        UNION ALL BY NAME
        SELECT 'raw_payments' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
        FROM raw_payments
        UNION ALL BY NAME
        SELECT 'raw_reviews' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
        FROM raw_reviews
    )
) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_no))))
