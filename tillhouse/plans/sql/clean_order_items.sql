SELECT * REPLACE (
    try_cast(regexp_extract(
        shipping_limit_date,
        '^[1-9]\d{3}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$'
    ) AS TIMESTAMP) AS shipping_limit_date
)
FROM raw_order_items
