SELECT
    seller_id,
    lpad(seller_zip_code_prefix, greatest(5, length(seller_zip_code_prefix))::INT, '0')
        AS seller_zip_code_prefix,
    CASE normalized
        WHEN 'sp' THEN 'sao paulo'
        WHEN 'sbc' THEN 'sao bernardo do campo'
        ELSE normalized
    END AS seller_city,
    seller_state
FROM raw_sellers
LEFT JOIN normalized_cities ON seller_city = spelling
