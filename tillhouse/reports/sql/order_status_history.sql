WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS no,
        no - row_number() OVER (PARTITION BY order_id, order_status ORDER BY changed_at, update_id)
            AS island
    FROM clean_order_updates
)
SELECT
    order_id,
    row_number() OVER in_time::INT AS period_no,
    order_status,
    min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER in_time AS valid_to,
    count(*) AS update_count
FROM numbered
GROUP BY order_id, order_status, island
WINDOW in_time AS (PARTITION BY order_id ORDER BY min(no))
