SELECT
    *,
    (SELECT count(*) FROM kept_pings WHERE zip = geolocation_zip_code_prefix) AS ping_count
FROM clean_geolocation
