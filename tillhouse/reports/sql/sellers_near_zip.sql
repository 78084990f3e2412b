SELECT
    zip_code_prefix,
    customer_count,
    count(*) FILTER (km <= 50) AS sellers_within_50km,
    first(seller_id ORDER BY km, seller_id) AS nearest_seller_id,
    min(km) AS nearest_km
FROM (
    SELECT
        zip_code_prefix,
        customer_count,
        seller_id,
        2 * 6371 * asin(sqrt(
            sin(radians(s.geolocation_lat - c.geolocation_lat) / 2) ** 2
            + cos(radians(s.geolocation_lat)) * cos(radians(c.geolocation_lat))
                * sin(radians(s.geolocation_lng - c.geolocation_lng) / 2) ** 2
        )) AS km
    FROM (
        SELECT
            customer_zip_code_prefix AS zip_code_prefix,
            geolocation_lat,
            geolocation_lng,
            count(*) AS customer_count
        FROM dim_customers
        WHERE geolocation_lat IS NOT NULL
        GROUP BY ALL
    ) c
    LEFT JOIN (
        SELECT *
        FROM dim_sellers
        JOIN clean_geolocation ON seller_zip_code_prefix = geolocation_zip_code_prefix
    ) s ON true
)
GROUP BY ALL
