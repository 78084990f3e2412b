SELECT review_score, count(*) AS order_count, avg(days) AS mean_delivery_days
FROM (
    SELECT
        review_score,
        floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400) AS days
    FROM fact_orders
)
WHERE review_score IS NOT NULL AND days IS NOT NULL
GROUP BY review_score
