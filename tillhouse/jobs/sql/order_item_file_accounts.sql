WITH lines AS (
    SELECT
        file_id,
        is_record,
        is_overlong,
        cells[list_position(header, 'price')] AS price,
        cells[list_position(header, 'freight_value')] AS freight,
        cells[list_position(header, 'order_item_id')] AS item_no,
        cells[list_position(header, 'shipping_limit_date')] AS deadline,
        try_cast(regexp_extract(
            deadline,
            '^[1-9]\d{3}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$'
        ) AS TIMESTAMP) AS parsed,
        is_record AND NOT is_overlong
            AND coalesce(regexp_full_match(price, '-?\d{1,16}(\.\d\d?)?'), true)
            AND coalesce(regexp_full_match(freight, '-?\d{1,16}(\.\d\d?)?'), true)
            AND coalesce(regexp_full_match(item_no, '-?\d{1,9}'), true)
            AND (deadline IS NULL OR parsed IS NOT NULL) AS fits
    FROM dropped_records
    WHERE source_name = 'order_items'
)
SELECT
    file_id,
    count(*) FILTER (is_record) AS record_count,
    count(*) FILTER (is_overlong) AS overlong,
    count(*) FILTER (is_record AND NOT is_overlong AND NOT fits) AS mistyped,
    count(*) FILTER (fits) AS accepted,
    coalesce(sum(try_cast(price AS DECIMAL(18, 2))) FILTER (fits), 0)::DECIMAL(28, 2)
        AS accepted_price
FROM csv_drops
LEFT JOIN lines USING (file_id)
WHERE source_name = 'order_items'
GROUP BY file_id
