SELECT
    *,
    order_status IS NOT DISTINCT FROM 'delivered' AND (
        order_approved_at IS NULL
        OR order_delivered_carrier_date IS NULL
        OR order_delivered_customer_date IS NULL
    ) AS status_date_inconsistent
FROM (
    SELECT
        update_id,
        changed_at,
        logged_at,
        order_id,
        customer_id,
        lower(regexp_replace(order_status, '^[\s\pZ\x85]+|[\s\pZ\x85]+$', '', 'g')) AS order_status,
        try_cast(regexp_extract(
            COLUMNS('^order_.*_(timestamp|at|date)$'),
            '^[1-9]\d{3}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$'
        ) AS TIMESTAMP)
    FROM (SELECT DISTINCT * FROM order_updates)
)
