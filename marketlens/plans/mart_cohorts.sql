-- Distinct customers per (first-order month, order month) with the month offset.
SELECT f.cohort_month,
       CAST(date_trunc('month', o.ordered_at) AS DATE) AS order_month,
       CAST(count(DISTINCT o.customer_id) AS BIGINT) AS users,
       CAST((year(date_trunc('month', o.ordered_at)) - year(f.cohort_month)) * 12
            + month(date_trunc('month', o.ordered_at)) - month(f.cohort_month) AS BIGINT)
           AS months_since_first
FROM stg_orders AS o
JOIN (
    SELECT customer_id, CAST(date_trunc('month', min(ordered_at)) AS DATE) AS cohort_month
    FROM stg_orders
    WHERE ordered_at IS NOT NULL
    GROUP BY customer_id
) AS f ON o.customer_id = f.customer_id
WHERE o.ordered_at IS NOT NULL
GROUP BY 1, 2, 4
