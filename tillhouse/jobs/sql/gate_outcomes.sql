SELECT
    gate,
    table_name,
    blocking_failures,
    sum(blocking_failures) OVER (PARTITION BY gate) = 0 AS published,
    if(published, row_count, 0) AS visible_rows
FROM (
    SELECT 'strict' AS gate, table_name, count(*) FILTER (violations > 0) AS blocking_failures
    FROM star_schema_checks
    GROUP BY table_name
    UNION ALL
    SELECT
        'structural',
        table_name,
        count(*) FILTER (violations > 0 AND check_no IN (46, 47, 48, 53, 55, 56))
    FROM star_schema_checks
    GROUP BY table_name
)
JOIN layer_row_counts USING (table_name)
