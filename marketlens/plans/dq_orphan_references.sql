-- Staged rows whose non-null reference matches nothing known, one count per reference.
WITH known_orders AS (
    SELECT order_id FROM order_history UNION SELECT order_id FROM order_landing
)
SELECT 'items_order' AS check_name, CAST(count(*) AS BIGINT) AS failures
FROM stg_order_items AS i
WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known_orders AS k WHERE k.order_id = i.order_id)
UNION ALL
SELECT 'items_product', CAST(count(*) AS BIGINT)
FROM stg_order_items AS i
WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products AS p WHERE p.product_id = i.product_id)
UNION ALL
SELECT 'payments_order', CAST(count(*) AS BIGINT)
FROM stg_payments AS p
WHERE p.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known_orders AS k WHERE k.order_id = p.order_id)
UNION ALL
SELECT 'reviews_order', CAST(count(*) AS BIGINT)
FROM stg_order_reviews AS r
WHERE r.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known_orders AS k WHERE k.order_id = r.order_id)
UNION ALL
SELECT 'orders_customer', CAST(count(*) AS BIGINT)
FROM stg_orders AS o
WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM buyers AS b WHERE b.customer_id = o.customer_id)
