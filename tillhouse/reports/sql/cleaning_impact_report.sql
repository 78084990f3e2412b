SELECT *
FROM (
    SELECT 'clean_geolocation', 'zip_padded', count(*)
    FROM named_pings
    WHERE zip != raw_zip
    UNION ALL
    SELECT 'clean_geolocation', 'null_zip_dropped', count(*)
    FROM named_pings
    WHERE zip IS NULL
    UNION ALL
    SELECT 'clean_geolocation', 'duplicate_dropped', count(*)
    FROM named_pings ANTI JOIN distinct_pings USING (line_no)
    WHERE zip IS NOT NULL
    UNION ALL
    SELECT 'clean_geolocation', 'city_normalized', count(*)
    FROM distinct_pings
    WHERE normalized != spelling
    UNION ALL
    SELECT 'clean_geolocation', 'city_replaced', count(*)
    FROM distinct_pings
    WHERE city != normalized
    UNION ALL
    SELECT 'clean_geolocation', 'state_corrected', count(*)
    FROM distinct_pings
    WHERE state != raw_state
    UNION ALL
    SELECT 'clean_geolocation', 'outside_dropped', count(*)
    FROM distinct_pings
    WHERE NOT inside
    UNION ALL
    SELECT 'clean_customers', 'zip_padded', count(*)
    FROM raw_customers
    WHERE length(customer_zip_code_prefix) < 5
    UNION ALL
    SELECT 'clean_sellers', 'zip_padded', count(*)
    FROM raw_sellers
    WHERE length(seller_zip_code_prefix) < 5
    UNION ALL
    SELECT 'clean_sellers', 'city_normalized', count(*)
    FROM raw_sellers JOIN normalized_cities ON seller_city = spelling
    WHERE normalized != spelling
    UNION ALL
    SELECT 'clean_sellers', 'city_replaced', count(*)
    FROM raw_sellers JOIN normalized_cities ON seller_city = spelling
    WHERE normalized IN ('sp', 'sbc')
    UNION ALL
    SELECT 'clean_products', 'category_filled', count(*)
    FROM raw_products
    WHERE product_category_name IS NULL
    UNION ALL
    SELECT 'clean_products', 'measure_filled', count(*)
    FROM (
        SELECT product_id, COLUMNS('_(g|cm)$') FROM completed_products
        EXCEPT
        SELECT product_id, if(COLUMNS('_(g|cm)$')::VARCHAR LIKE '%nan', NULL, COLUMNS('_(g|cm)$'))
        FROM raw_products
    )
    UNION ALL
    SELECT 'clean_products', 'impossible_dropped', count(*)
    FROM raw_products ANTI JOIN clean_products USING (product_id)
    UNION ALL
    SELECT 'clean_reviews', 'superseded_dropped', count(*)
    FROM (SELECT review_id FROM raw_reviews EXCEPT ALL SELECT review_id FROM clean_reviews)
) impact (table_name, rule_name, rows_affected)
