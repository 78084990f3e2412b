SELECT
    city,
    count(*) AS spelling_count,
    sum(pings)::BIGINT AS ping_count,
    first(spelling ORDER BY pings DESC, spelling) AS top_spelling
FROM (SELECT city, spelling, count(*) AS pings FROM named_pings WHERE city IS NOT NULL GROUP BY ALL)
GROUP BY city
HAVING spelling_count > 1
