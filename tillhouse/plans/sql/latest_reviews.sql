SELECT
    order_id,
    review_id,
    review_score,
    has_comment,
    count(*) OVER (PARTITION BY order_id) AS review_count
FROM clean_reviews
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY
        review_creation_date DESC NULLS FIRST,
        review_answer_timestamp DESC NULLS FIRST,
        review_id DESC
) = 1
