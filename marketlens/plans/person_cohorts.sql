-- Cohorts by person: distinct persons per (first-order month, order month).
WITH person_orders AS (
    SELECT c.customer_unique_id AS person, o.ordered_at
    FROM stg_orders AS o
    JOIN stg_customers AS c ON o.customer_id = c.customer_id
    WHERE o.ordered_at IS NOT NULL
),
firsts AS (
    SELECT person, CAST(date_trunc('month', min(ordered_at)) AS DATE) AS cohort_month
    FROM person_orders
    GROUP BY person
)
SELECT f.cohort_month, CAST(date_trunc('month', p.ordered_at) AS DATE) AS order_month,
       CAST(count(DISTINCT p.person) AS BIGINT) AS users,
       CAST((year(date_trunc('month', p.ordered_at)) - year(f.cohort_month)) * 12
            + month(date_trunc('month', p.ordered_at)) - month(f.cohort_month) AS BIGINT)
           AS months_since_first
FROM person_orders AS p
JOIN firsts AS f ON p.person = f.person
GROUP BY 1, 2, 4
