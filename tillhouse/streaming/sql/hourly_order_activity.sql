SELECT
    date_trunc('hour', changed_at) AS hour_start,
    order_status,
    count(*) FILTER (logged_at <= changed_at + INTERVAL 24 HOUR) AS on_time_updates,
    count(*) FILTER (logged_at > changed_at + INTERVAL 24 HOUR) AS late_updates
FROM clean_order_updates
GROUP BY ALL
