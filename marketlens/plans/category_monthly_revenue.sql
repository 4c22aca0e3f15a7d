-- Per purchase month and category: distinct orders and item revenue over item-order pairs.
SELECT CAST(date_trunc('month', o.ordered_at) AS DATE) AS month, p.category,
       CAST(count(DISTINCT i.order_id) AS BIGINT) AS orders,
       CAST(sum(i.price) AS DECIMAL(18,2)) AS revenue
FROM stg_order_items AS i
JOIN stg_products AS p ON i.product_id = p.product_id
JOIN stg_orders AS o ON i.order_id = o.order_id
WHERE o.ordered_at IS NOT NULL
GROUP BY 1, 2
