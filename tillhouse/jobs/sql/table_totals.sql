SELECT
    table_name,
    row_count,
    CASE table_name
        WHEN 'clean_order_items' THEN (SELECT coalesce(sum(price), 0) FROM clean_order_items)
        WHEN 'fact_order_items' THEN (SELECT coalesce(sum(price), 0) FROM fact_order_items)
        WHEN 'fact_orders' THEN (SELECT coalesce(sum(total_price), 0) FROM fact_orders)
    END::DECIMAL(28, 2) AS revenue
FROM layer_row_counts
