-- Per seller and purchase month over line-order pairs: pairs, distinct orders, item
-- revenue, pairs handed to the carrier after the shipping limit, and their share.
SELECT seller_id, month, lines, orders, revenue, late_lines,
       CAST(CAST((2 * late_lines * 10000 + lines) // (2 * lines) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(18,2)) AS late_pct
FROM (
    SELECT i.seller_id, CAST(date_trunc('month', o.ordered_at) AS DATE) AS month,
           CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT i.order_id) AS BIGINT) AS orders,
           CAST(sum(i.price) AS DECIMAL(18,2)) AS revenue,
           CAST(count(*) FILTER (WHERE i.shipping_limit_date IS NOT NULL AND o.shipped_at IS NOT NULL
                                   AND o.shipped_at > i.shipping_limit_date) AS BIGINT) AS late_lines
    FROM stg_order_items AS i
    JOIN stg_orders AS o ON i.order_id = o.order_id
    WHERE o.ordered_at IS NOT NULL
    GROUP BY 1, 2
) AS per_seller
