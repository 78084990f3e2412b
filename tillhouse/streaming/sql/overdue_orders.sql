SELECT
    order_id,
    min(changed_at) FILTER (order_status = 'approved') AS approved_at,
    approved_at + INTERVAL 72 HOUR AS deadline,
    min(changed_at) FILTER (order_status IN ('shipped', 'delivered', 'canceled')) AS resolved_at
FROM clean_order_updates
GROUP BY order_id
HAVING deadline < (SELECT max(changed_at) FROM order_updates)
    AND (resolved_at IS NULL OR resolved_at > deadline)
