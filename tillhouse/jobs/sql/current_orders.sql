SELECT * EXCLUDE (update_id, changed_at, logged_at), update_id AS last_update_id
FROM (FROM clean_orders UNION ALL BY NAME FROM clean_order_updates)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
) = 1
