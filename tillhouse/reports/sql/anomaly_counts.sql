SELECT anomaly, row_count, table_rows
FROM (
    SELECT 'price_not_positive', count(*), count(*) FILTER (price <= 0)
    FROM raw_order_items
    UNION ALL
    SELECT 'negative_freight', count(*), count(*) FILTER (freight_value < 0)
    FROM raw_order_items
    UNION ALL
    SELECT 'placeholder_type', count(*), count(*) FILTER (payment_type = 'not_defined')
    FROM raw_payments
    UNION ALL
    SELECT 'negative_payment', count(*), count(*) FILTER (payment_value < 0)
    FROM raw_payments
    UNION ALL
    SELECT 'zero_installments', count(*), count(*) FILTER (payment_installments = 0)
    FROM raw_payments
    UNION ALL
    SELECT 'delivered_without_dates', count(*), count(*) FILTER (status_date_inconsistent)
    FROM clean_orders
    UNION ALL
    SELECT 'delivered_before_purchase', count(*),
        count(*) FILTER (order_delivered_customer_date < order_purchase_timestamp)
    FROM clean_orders
    UNION ALL
    SELECT 'approved_before_purchase', count(*),
        count(*) FILTER (order_approved_at < order_purchase_timestamp)
    FROM clean_orders
) counts (anomaly, table_rows, row_count)
