-- All pairs of products that share an order, with the strength of each pairing.
WITH basket AS (
    SELECT DISTINCT order_id, product_id FROM stg_order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), alone AS (SELECT product_id, count(*) AS n FROM basket GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
    FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT product_a, product_b, orders, orders / a.n AS confidence_ab, orders / b.n AS confidence_ba,
       orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM basket) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN alone a ON a.product_id = product_a JOIN alone b ON b.product_id = product_b
