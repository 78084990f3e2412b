SELECT
    line_no,
    geolocation_zip_code_prefix AS raw_zip,
    lpad(raw_zip, greatest(5, length(raw_zip))::INT, '0') AS zip,
    if(geolocation_lat::VARCHAR LIKE '%nan', NULL, geolocation_lat) AS lat,
    if(geolocation_lng::VARCHAR LIKE '%nan', NULL, geolocation_lng) AS lng,
    geolocation_city AS spelling,
    normalized,
    CASE
        WHEN normalized IN ('saopaulo', 'sp', 'sa£o paulo') THEN 'sao paulo'
        WHEN normalized = 'rj' THEN 'rio de janeiro'
        WHEN normalized = 'bh' THEN 'belo horizonte'
        ELSE normalized
    END AS city,
    geolocation_state AS raw_state,
    if(city = 'rio de janeiro' AND raw_state = 'AC', 'RJ', raw_state) AS state,
    coalesce(lat BETWEEN -34 AND 5 AND lng BETWEEN -74 AND -35, false) AS inside
FROM raw_geolocation
LEFT JOIN normalized_cities ON geolocation_city = normalized_cities.spelling
