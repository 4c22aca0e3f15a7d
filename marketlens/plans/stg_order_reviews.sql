-- Reviews with both ids, renamed, not deduplicated.
SELECT review_id, order_id, review_score, review_comment_title AS title,
       review_comment_message AS message,
       date_trunc('second', review_creation_date) AS created_at,
       date_trunc('second', review_answer_timestamp) AS answered_at
FROM order_reviews
WHERE review_id IS NOT NULL AND order_id IS NOT NULL
