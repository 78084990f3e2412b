WITH live AS (
    SELECT
        order_purchase_timestamp::DATE AS bought,
        coalesce(order_delivered_customer_date::DATE, 'infinity') AS arrived,
        order_estimated_delivery_date::DATE AS promised
    FROM clean_orders
    WHERE bought IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
)
SELECT
    calendar_day,
    count(bought) AS open_orders,
    count(*) FILTER (promised < calendar_day) AS overdue_orders
FROM (
    SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS calendar_day
    FROM live
)
LEFT JOIN live ON bought <= calendar_day AND arrived > calendar_day
GROUP BY calendar_day
