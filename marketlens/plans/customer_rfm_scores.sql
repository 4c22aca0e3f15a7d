-- Scores from 1 to 5: the share of persons who are strictly worse.
WITH days AS (
    SELECT *, date_diff('day', last_ordered_at::DATE, max(last_ordered_at::DATE) OVER ()) AS recency_days
    FROM customer_lifetime_value
)
SELECT customer_unique_id, recency_days::INTEGER AS recency_days, orders, revenue,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM days
