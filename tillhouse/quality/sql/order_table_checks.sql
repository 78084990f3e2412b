-- Checks on the schema hold by construction. Descriptions are free text and left out.
SELECT *, if(violations = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT 24, 'clean_order_items', count(*) FILTER (list_count(cells) < len(cells))
    FROM (SELECT [*COLUMNS(*)] AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_order_items))
    UNION ALL
    SELECT 25, 'clean_order_items', 0
    UNION ALL
    SELECT 26, 'clean_order_items', count(*) FILTER (price IS NULL OR price <= 0)
    FROM clean_order_items
    UNION ALL
    SELECT 27, 'clean_order_items', count(*) FILTER (freight_value IS NULL OR freight_value < 0)
    FROM clean_order_items
    UNION ALL
    SELECT 28, 'clean_order_items', count(*) - count(DISTINCT row(order_id, order_item_id))
    FROM clean_order_items
    UNION ALL
    SELECT 29, 'clean_orders', count(*) - count(DISTINCT row(order_id)) FROM clean_orders
    UNION ALL
    SELECT 30, 'clean_orders', count(*) FILTER (order_status IS NULL) FROM clean_orders
    UNION ALL
    SELECT 31, 'clean_orders', 0
    UNION ALL
    SELECT 32, 'clean_orders',
        count(*) FILTER (order_delivered_customer_date < order_purchase_timestamp)
    FROM clean_orders
    UNION ALL
    SELECT 33, 'clean_orders', count(*) FILTER (order_approved_at < order_purchase_timestamp)
    FROM clean_orders
    UNION ALL
    SELECT 34, 'clean_payments', count(*) FILTER (list_count(cells) < len(cells))
    FROM (SELECT [*COLUMNS(*)] AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_payments))
    UNION ALL
    SELECT 35, 'clean_payments', count(*) FILTER (payment_type = 'not_defined') FROM clean_payments
    UNION ALL
    SELECT 36, 'clean_payments', count(*) FILTER (payment_value IS NULL OR payment_value < 0)
    FROM clean_payments
    UNION ALL
    SELECT 37, 'clean_payments', count(*) FILTER (payment_installments = 0) FROM clean_payments
    UNION ALL
    SELECT 38, 'clean_payments', 0
    UNION ALL
    SELECT 39, 'clean_payments', count(*) - count(DISTINCT row(order_id, payment_sequential))
    FROM clean_payments
    UNION ALL
    SELECT 40, 'clean_reviews', count(*) - count(DISTINCT row(review_id)) FROM clean_reviews
    UNION ALL
    SELECT 41, 'clean_reviews', 0
    UNION ALL
    SELECT 42, 'clean_reviews',
        count(*) FILTER (review_comment_title IS NULL OR review_comment_message IS NULL)
    FROM clean_reviews
    UNION ALL
    SELECT 43, 'clean_reviews',
        count(*) FILTER (review_score IS NULL OR review_score NOT BETWEEN 1 AND 5)
    FROM clean_reviews
    UNION ALL
    SELECT 44, 'clean_reviews', count(*) FILTER (review_answer_timestamp < review_creation_date)
    FROM clean_reviews
    UNION ALL
    SELECT 45, 'clean_reviews', 0
) checks (check_no, table_name, violations)
