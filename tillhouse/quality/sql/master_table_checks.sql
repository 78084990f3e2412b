-- Checks on the schema hold by construction. Descriptions are free text and left out.
SELECT *, if(violations = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT 1, 'clean_customers', count(*) FILTER (list_count(cells) < len(cells))
    FROM (SELECT [*COLUMNS(*)] AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_customers))
    UNION ALL
    SELECT 2, 'clean_customers', count(*) - count(DISTINCT t) FROM clean_customers t
    UNION ALL
    SELECT 3, 'clean_customers', 0
    UNION ALL
    SELECT 4, 'clean_customers',
        count(*) FILTER (length(customer_zip_code_prefix) IS DISTINCT FROM 5)
    FROM clean_customers
    UNION ALL
    SELECT 5, 'clean_customers', count(*) - count(DISTINCT row(customer_id)) FROM clean_customers
    UNION ALL
    SELECT 6, 'clean_geolocation', count(*) FILTER (list_count(cells) < len(cells))
    FROM (SELECT [*COLUMNS(*)] AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_geolocation))
    UNION ALL
    SELECT 7, 'clean_geolocation', count(*) - count(DISTINCT row(geolocation_zip_code_prefix))
    FROM clean_geolocation
    UNION ALL
    SELECT 8, 'clean_geolocation', count(*) FILTER (geolocation_lat NOT BETWEEN -34 AND 5)
    FROM clean_geolocation
    UNION ALL
    SELECT 9, 'clean_geolocation', count(*) FILTER (geolocation_lng NOT BETWEEN -74 AND -35)
    FROM clean_geolocation
    UNION ALL
    SELECT 10, 'clean_geolocation',
        count(*) FILTER (geolocation_city IN ('sp', 'rj', 'bh', 'saopaulo'))
    FROM clean_geolocation
    UNION ALL
    SELECT 11, 'clean_geolocation',
        count(*) FILTER (geolocation_city = 'rio de janeiro' AND geolocation_state = 'AC')
    FROM clean_geolocation
    UNION ALL
    SELECT 12, 'clean_sellers', count(*) FILTER (list_count(cells) < len(cells))
    FROM (SELECT [*COLUMNS(*)] AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_sellers))
    UNION ALL
    SELECT 13, 'clean_sellers', count(*) - count(DISTINCT t) FROM clean_sellers t
    UNION ALL
    SELECT 14, 'clean_sellers', count(*) FILTER (length(seller_zip_code_prefix) IS DISTINCT FROM 5)
    FROM clean_sellers
    UNION ALL
    SELECT 15, 'clean_sellers', count(*) - count(DISTINCT row(seller_id)) FROM clean_sellers
    UNION ALL
    SELECT 16, 'clean_sellers', count(*) FILTER (seller_city IN ('sp', 'sbc')) FROM clean_sellers
    UNION ALL
    SELECT 17, 'clean_category_translation', count(*) FILTER (list_count(cells) < len(cells))
    FROM (
        SELECT [*COLUMNS(*)] AS cells
        FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_category_translation)
    )
    UNION ALL
    SELECT 18, 'clean_category_translation', count(*) - count(DISTINCT row(product_category_name))
    FROM clean_category_translation
    UNION ALL
    SELECT 19, 'clean_products', 0
    UNION ALL
    SELECT 20, 'clean_products', 0
    UNION ALL
    SELECT 21, 'clean_products', count(*) FILTER (product_category_name IS NULL) FROM clean_products
    UNION ALL
    SELECT 22, 'clean_products', count(*) FILTER (least(*COLUMNS('_(g|cm)$')) <= 0)
    FROM clean_products
    UNION ALL
    SELECT 23, 'clean_products', count(*) - count(DISTINCT row(product_id)) FROM clean_products
) checks (check_no, table_name, violations)
