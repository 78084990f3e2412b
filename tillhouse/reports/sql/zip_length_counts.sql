SELECT
    table_name,
    stage,
    length(zip)::INT AS zip_length,
    count(*) AS row_count,
    row_number() OVER (PARTITION BY table_name, stage ORDER BY row_count DESC, zip_length)::INT
        AS frequency_rank
FROM (
    SELECT
        table_name,
        unnest(['raw', 'padded']) AS stage,
        unnest([value, lpad(value, greatest(5, length(value))::INT, '0')]) AS zip
    FROM raw_cells
    WHERE column_name LIKE '%zip_code_prefix' AND value IS NOT NULL
)
GROUP BY table_name, stage, zip_length
