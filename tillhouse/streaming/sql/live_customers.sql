SELECT
    file_id,
    cells[list_position(header, 'customer_id')] AS customer_id,
    cells[list_position(header, 'customer_unique_id')] AS customer_unique_id,
    lpad(zip, greatest(5, length(zip))::INT, '0') AS customer_zip_code_prefix,
    cells[list_position(header, 'customer_city')] AS customer_city,
    cells[list_position(header, 'customer_state')] AS customer_state
FROM (
    SELECT *, cells[list_position(header, 'customer_zip_code_prefix')] AS zip FROM dropped_records
)
WHERE source_name = 'customers' AND is_record AND NOT is_overlong
