SELECT DISTINCT
    filed.order_id,
    review_id,
    kept.order_id AS kept_order_id,
    filed.order_id NOT IN (SELECT order_id FROM clean_reviews) AS left_unreviewed
FROM raw_reviews filed
JOIN clean_reviews kept USING (review_id)
WHERE filed.order_id != kept.order_id
