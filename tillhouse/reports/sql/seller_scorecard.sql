SELECT
    seller_id,
    seller_state,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue,
    rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
    count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS late_lines,
    avg(review_score) FILTER (line_no = 1) AS mean_review_score
FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_id, order_id) AS line_no FROM fact_order_items
)
LEFT JOIN fact_orders USING (order_id)
WHERE seller_id IS NOT NULL
GROUP BY seller_id, seller_state
