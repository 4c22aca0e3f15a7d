-- Per month of review creation: reviews, mean hours from creation to answer (half away
-- from zero to 2 decimals), reviews answered within 24 hours and their share.
SELECT month, reviews,
       CAST(CAST(sign(seconds) * ((2 * abs(seconds) * 100 + reviews * 3600) // (2 * reviews * 3600))
                 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_hours_to_answer,
       within_day,
       CAST(CAST((2 * within_day * 10000 + reviews) // (2 * reviews) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(18,2)) AS within_day_pct
FROM (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
           CAST(count(*) AS BIGINT) AS reviews,
           CAST(sum(epoch(answered_at) - epoch(created_at)) AS HUGEINT) AS seconds,
           CAST(count(*) FILTER (WHERE epoch(answered_at) - epoch(created_at) <= 86400) AS BIGINT)
               AS within_day
    FROM stg_order_reviews
    GROUP BY 1
) AS monthly
