SELECT
    table_name,
    max(row_count) AS row_count,
    count(*)::INT AS column_count,
    sum(row_count - filled)::BIGINT AS null_cells
FROM (
    SELECT 'dim_customers', (SELECT count(*) FROM dim_customers), unnest([*COLUMNS(*)])
    FROM (SELECT count(COLUMNS(*)) FROM dim_customers)
    UNION ALL
    SELECT 'dim_products', (SELECT count(*) FROM dim_products), unnest([*COLUMNS(*)])
    FROM (SELECT count(COLUMNS(*)) FROM dim_products)
    UNION ALL
    SELECT 'dim_sellers', (SELECT count(*) FROM dim_sellers), unnest([*COLUMNS(*)])
    FROM (SELECT count(COLUMNS(*)) FROM dim_sellers)
    UNION ALL
    SELECT 'fact_orders', (SELECT count(*) FROM fact_orders), unnest([*COLUMNS(*)])
    FROM (SELECT count(COLUMNS(*)) FROM fact_orders)
    UNION ALL
    SELECT 'fact_order_items', (SELECT count(*) FROM fact_order_items), unnest([*COLUMNS(*)])
    FROM (SELECT count(COLUMNS(*)) FROM fact_order_items)
) counts (table_name, row_count, filled)
GROUP BY table_name
