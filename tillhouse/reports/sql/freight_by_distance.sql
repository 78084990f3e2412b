SELECT
    (floor(km / 100) * 100)::INT AS band_start_km,
    count(*) AS line_count,
    avg(km) AS mean_km,
    avg(freight_value) AS mean_freight
FROM (
    SELECT
        freight_value,
        2 * 6371 * asin(sqrt(
            sin(radians(s.geolocation_lat - c.geolocation_lat) / 2) ** 2
            + cos(radians(s.geolocation_lat)) * cos(radians(c.geolocation_lat))
                * sin(radians(s.geolocation_lng - c.geolocation_lng) / 2) ** 2
        )) AS km
    FROM fact_order_items
    LEFT JOIN dim_customers c USING (customer_id)
    LEFT JOIN dim_sellers USING (seller_id)
    LEFT JOIN clean_geolocation s ON seller_zip_code_prefix = s.geolocation_zip_code_prefix
)
GROUP BY 1
