SELECT replace(table_name, 'raw_', 'clean_') AS table_name, figure, column_name, figure_value
FROM (
    SELECT table_name, 'rows_read', NULL, row_count FROM profile_duplicates
    UNION ALL
    SELECT table_name, 'rows_written', NULL, row_count FROM layer_row_counts WHERE layer = 'silver'
    UNION ALL
    SELECT table_name, 'repeated_rows', NULL, surplus_rows FROM profile_duplicates
    UNION ALL
    SELECT table_name, 'nulls', column_name, null_count FROM profile_columns
    UNION ALL
    SELECT table_name, 'distinct_values', column_name, distinct_count
    FROM profile_cardinality
    WHERE table_name = 'raw_category_translation'
        OR table_name = 'raw_customers' AND column_name LIKE '%_id'
    UNION ALL
    SELECT table_name, 'repeated_keys', NULL, surplus_keys
    FROM profile_duplicates
    WHERE table_name = 'raw_payments'
    UNION ALL
    SELECT 'clean_reviews', 'repeated_keys', NULL, count(*) - count(DISTINCT review_id)
    FROM clean_reviews
    UNION ALL
    SELECT
        CASE WHEN anomaly IN ('price_not_positive', 'negative_freight') THEN 'clean_order_items'
             WHEN anomaly SIMILAR TO '(delivered|approved).*' THEN 'clean_orders'
             ELSE 'clean_payments' END,
        anomaly,
        NULL,
        row_count
    FROM anomaly_counts
) figures (table_name, figure, column_name, figure_value)
