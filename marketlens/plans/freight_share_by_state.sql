-- Per buyer state (NULL when the customer is unknown) over line-order pairs: distinct
-- orders, item value, freight, and freight's share of item value plus freight.
SELECT customer_state, orders, items_value, freight,
       CAST(CAST((2 * CAST(freight * 100 AS HUGEINT) * 10000
                  + CAST((items_value + freight) * 100 AS HUGEINT))
                 // (2 * CAST((items_value + freight) * 100 AS HUGEINT)) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(18,2)) AS freight_share_pct
FROM (
    SELECT c.customer_state, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
           CAST(sum(i.price) AS DECIMAL(18,2)) AS items_value,
           CAST(sum(i.freight_value) AS DECIMAL(18,2)) AS freight
    FROM stg_orders AS o
    JOIN stg_order_items AS i ON i.order_id = o.order_id
    LEFT JOIN stg_customers AS c ON o.customer_id = c.customer_id
    GROUP BY 1
) AS per_state
