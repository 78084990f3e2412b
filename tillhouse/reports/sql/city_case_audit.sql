SELECT
    table_name,
    count(value) AS city_rows,
    count(*) FILTER (
        regexp_matches(value, '[\p{Ll}ºª]') AND NOT regexp_matches(value, '[\p{Lu}\p{Lt}]')
    ) AS lower_rows,
    lower_rows = city_rows AS all_lower,
    lower_rows > 0 AS any_lower
FROM raw_cells
WHERE column_name LIKE '%city'
GROUP BY table_name
