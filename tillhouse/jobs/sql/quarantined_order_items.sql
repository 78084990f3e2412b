SELECT *
FROM (
    SELECT *, concat_ws(
        ', ',
        if(
            product_id IS NULL OR seller_id IS NULL OR shipping_limit_date IS NULL
                OR price IS NULL OR freight_value IS NULL,
            'missing_value',
            NULL
        ),
        if(price > 0, NULL, 'bad_price'),
        if(freight_value >= 0, NULL, 'bad_freight'),
        if(count(*) OVER (PARTITION BY order_id, order_item_id) > 1, 'repeated_key', NULL),
        if(order_id IN (SELECT order_id FROM raw_orders), NULL, 'unknown_order'),
        if(seller_id IN (SELECT seller_id FROM raw_sellers), NULL, 'unknown_seller')
    ) AS reasons
    FROM clean_order_items
)
WHERE reasons != ''
