-- Rows of each stored staging table.
SELECT 'stg_orders' AS model, CAST(count(*) AS BIGINT) AS rows FROM stg_orders
UNION ALL SELECT 'stg_order_items', CAST(count(*) AS BIGINT) FROM stg_order_items
UNION ALL SELECT 'stg_payments', CAST(count(*) AS BIGINT) FROM stg_payments
UNION ALL SELECT 'stg_customers', CAST(count(*) AS BIGINT) FROM stg_customers
UNION ALL SELECT 'stg_products', CAST(count(*) AS BIGINT) FROM stg_products
UNION ALL SELECT 'stg_order_reviews', CAST(count(*) AS BIGINT) FROM stg_order_reviews
