SELECT
    zip AS zip_code_prefix,
    count(DISTINCT city) AS city_count,
    arg_min(city, line_no) AS first_city,
    first(city ORDER BY pings DESC, city) AS commonest_city,
    arg_min(pings, line_no) / count(*) AS first_city_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY zip, city) AS pings
    FROM kept_pings
    WHERE city IS NOT NULL
)
GROUP BY zip
HAVING city_count > 1
