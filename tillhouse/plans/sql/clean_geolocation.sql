SELECT
    zip AS geolocation_zip_code_prefix,
    avg(lat) AS geolocation_lat,
    avg(lng) AS geolocation_lng,
    arg_min(city, line_no) AS geolocation_city,
    arg_min(state, line_no) AS geolocation_state
FROM kept_pings
GROUP BY zip
