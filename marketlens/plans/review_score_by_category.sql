-- Per category: distinct (review, order, category) triples, mean score, scores of 1 or 2.
WITH triples AS (
    SELECT DISTINCT r.review_id, r.order_id, p.category, r.review_score
    FROM stg_order_reviews AS r
    JOIN stg_order_items AS i ON r.order_id = i.order_id
    JOIN stg_products AS p ON i.product_id = p.product_id
)
SELECT category, CAST(count(*) AS BIGINT) AS reviews,
       CAST(CAST((2 * sum(review_score) * 100 + count(*)) // (2 * count(*)) AS DECIMAL(18,0))
            * 0.01 AS DECIMAL(18,2)) AS avg_score,
       CAST(count(*) FILTER (WHERE review_score <= 2) AS BIGINT) AS low_scores
FROM triples
GROUP BY category
