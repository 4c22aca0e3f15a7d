-- Staged reviews answered before creation; review ids filed for two or more orders.
SELECT 'answered_before_created' AS check_name,
       CAST(count(*) FILTER (WHERE answered_at < created_at) AS BIGINT) AS failures
FROM stg_order_reviews
UNION ALL
SELECT 'shared_review_id', CAST(count(*) AS BIGINT)
FROM (SELECT review_id FROM stg_order_reviews GROUP BY review_id HAVING count(DISTINCT order_id) >= 2)
