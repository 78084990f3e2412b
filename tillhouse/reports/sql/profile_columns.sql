SELECT
    table_name,
    column_name,
    data_type,
    count(*) AS row_count,
    count(value) AS non_null_count,
    count(*) - count(value) AS null_count
FROM raw_cells
GROUP BY ALL
