SELECT
    * REPLACE (
        coalesce(review_comment_title, '') AS review_comment_title,
        coalesce(review_comment_message, '') AS review_comment_message
    ),
    count(*) OVER (PARTITION BY order_id) > 1 AS order_has_multiple_reviews,
    review_comment_message IS NOT NULL AS has_comment
FROM (
    SELECT *
    FROM review_versions
    QUALIFY row_number() OVER (
        PARTITION BY review_id
        ORDER BY
            review_creation_date DESC NULLS FIRST,
            review_answer_timestamp DESC NULLS FIRST,
            order_id DESC,
            review_score DESC,
            review_comment_title DESC,
            review_comment_message DESC
    ) = 1
)
