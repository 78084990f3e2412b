SELECT deliveries.*, review_id, review_score, answered_at
FROM (SELECT order_id, order_delivered_customer_date AS delivered_at FROM clean_orders) deliveries
LEFT JOIN (
    SELECT DISTINCT order_id, review_id, review_score, review_answer_timestamp AS answered_at
    FROM review_versions
) answers
    ON deliveries.order_id = answers.order_id
    AND answered_at BETWEEN delivered_at AND delivered_at + INTERVAL 168 HOUR
WHERE delivered_at IS NOT NULL
