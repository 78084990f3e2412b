SELECT
    file_id,
    cells[list_position(header, 'review_id')] AS review_id,
    cells[list_position(header, 'order_id')] AS order_id,
    try_cast(regexp_extract(cells[list_position(header, 'review_score')], '^-?\d+$') AS INT)
        AS review_score,
    cells[list_position(header, 'review_comment_title')] AS review_comment_title,
    cells[list_position(header, 'review_comment_message')] AS review_comment_message,
    try_cast(regexp_extract(
        cells[list_position(header, 'review_creation_date')],
        '^[1-9]\d{3}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$'
    ) AS TIMESTAMP) AS review_creation_date,
    try_cast(regexp_extract(
        cells[list_position(header, 'review_answer_timestamp')],
        '^[1-9]\d{3}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$'
    ) AS TIMESTAMP) AS review_answer_timestamp
FROM dropped_records
WHERE source_name = 'reviews' AND is_record AND NOT is_overlong
