SELECT
    c.order_status,
    count(*) AS order_count,
    count(*) - count(c.order_purchase_timestamp) AS no_purchase,
    count(*) - count(c.order_approved_at) AS no_approval,
    count(*) - count(c.order_delivered_carrier_date) AS no_carrier_date,
    count(*) - count(c.order_delivered_customer_date) AS no_delivery,
    count(*) - count(c.order_estimated_delivery_date) AS no_estimate,
    count(*) FILTER (
        (c.order_purchase_timestamp IS NULL AND r.order_purchase_timestamp NOTNULL)
        OR (c.order_approved_at IS NULL AND r.order_approved_at NOTNULL)
        OR (c.order_delivered_carrier_date IS NULL AND r.order_delivered_carrier_date NOTNULL)
        OR (c.order_delivered_customer_date IS NULL AND r.order_delivered_customer_date NOTNULL)
        OR (c.order_estimated_delivery_date IS NULL AND r.order_estimated_delivery_date NOTNULL)
    ) AS unparseable_orders
FROM clean_orders c
JOIN raw_orders r USING (order_id)
GROUP BY 1
