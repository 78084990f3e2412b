SELECT
    source_name,
    column_name,
    CASE
        WHEN bool_and(regexp_full_match(value, '-?\d{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '-?\d{1,18}(\.\d+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(value) AS value_count,
    count(*) FILTER (NOT regexp_full_match(value, '-?\d{1,18}(\.\d+)?')) AS non_numbers,
    count(*) FILTER (regexp_full_match(value, '0\d{1,17}')) AS leading_zero_values
FROM (
    SELECT
        source_name,
        unnest(header) AS column_name,
        unnest(if(is_record AND NOT is_overlong, cells, [])) AS value
    FROM dropped_records
)
GROUP BY source_name, column_name
