-- Per person cohort: persons, persons with an order in a later month, and their share.
WITH person_orders AS (
    SELECT c.customer_unique_id AS person,
           CAST(date_trunc('month', o.ordered_at) AS DATE) AS order_month
    FROM stg_orders AS o
    JOIN stg_customers AS c ON o.customer_id = c.customer_id
    WHERE o.ordered_at IS NOT NULL
),
per_person AS (
    SELECT person, min(order_month) AS cohort_month,
           count(DISTINCT order_month) > 1 AS repeated
    FROM person_orders
    GROUP BY person
)
SELECT cohort_month, CAST(count(*) AS BIGINT) AS persons,
       CAST(count(*) FILTER (WHERE repeated) AS BIGINT) AS repeaters,
       CAST(CAST((2 * count(*) FILTER (WHERE repeated) * 10000 + count(*)) // (2 * count(*))
                 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS repeat_pct
FROM per_person
GROUP BY cohort_month
