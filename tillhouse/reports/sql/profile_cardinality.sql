SELECT
    table_name,
    column_name,
    count(DISTINCT value) AS distinct_count,
    count(DISTINCT value) = count(*) AS is_key
FROM raw_cells
GROUP BY ALL
