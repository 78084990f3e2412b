SELECT * FROM raw_geolocation ORDER BY line_no LIMIT 5
