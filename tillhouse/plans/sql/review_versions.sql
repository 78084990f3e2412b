SELECT
    * EXCLUDE (review_creation_date, review_answer_timestamp),
    try_cast(regexp_extract(
        COLUMNS('_(date|timestamp)$'),
        '^[1-9]\d{3}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$'
    ) AS TIMESTAMP)
FROM raw_reviews
