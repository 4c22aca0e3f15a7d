-- One row for each staged order; repeated lines, payments and reviews count once.
WITH speaker AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
        delivered_at DESC NULLS LAST, shipped_at DESC NULLS LAST, approved_at DESC NULLS LAST,
        ordered_at DESC NULLS LAST, estimated_at DESC NULLS LAST, order_status NULLS LAST,
        customer_id NULLS LAST) AS place
    FROM stg_orders
), lines AS (
    SELECT order_id, count(*) AS lines, count(DISTINCT seller_id) AS sellers, sum(price) AS item_value,
           sum(freight_value) AS freight
    FROM (SELECT DISTINCT * FROM stg_order_items) GROUP BY order_id
), payments AS (
    SELECT order_id, payment_value::DECIMAL(18,2) AS payment_value FROM (SELECT DISTINCT * FROM payment_history)
    WHERE payment_value > 0 AND payment_type <> 'not_defined'
    UNION ALL
    SELECT order_id, payment_value FROM (
        SELECT order_id, payment_type, TRY_CAST(CAST(payment_value AS VARCHAR) AS DECIMAL(18,2)) AS payment_value
        FROM compact_payment_landing) WHERE payment_value > 0 AND payment_type <> 'not_defined'
), paid AS (SELECT order_id, sum(payment_value) AS paid FROM payments GROUP BY order_id),
scores AS (
    SELECT order_id, avg(review_score) AS review_score
    FROM (SELECT DISTINCT * FROM stg_order_reviews) GROUP BY order_id
)
SELECT o.order_id, c.customer_unique_id, c.customer_state, o.order_status, o.ordered_at, o.delivery_days,
       o.delivered_at::DATE > o.estimated_at::DATE AS late,
       coalesce(l.lines, 0) AS lines, coalesce(l.sellers, 0) AS sellers,
       coalesce(l.item_value, 0)::DECIMAL(18,2) AS item_value, coalesce(l.freight, 0)::DECIMAL(18,2) AS freight,
       coalesce(p.paid, 0)::DECIMAL(18,2) AS paid, s.review_score
FROM speaker o LEFT JOIN stg_customers c USING (customer_id)
LEFT JOIN lines l ON l.order_id = o.order_id LEFT JOIN paid p ON p.order_id = o.order_id
LEFT JOIN scores s ON s.order_id = o.order_id
WHERE o.place = 1
