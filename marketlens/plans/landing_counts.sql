-- Stored rows of each landing table under its warehouse name.
SELECT 'orders_stream' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM order_landing
UNION ALL SELECT 'order_items_stream', CAST(count(*) AS BIGINT) FROM line_landing
UNION ALL SELECT 'payments_stream', CAST(count(*) AS BIGINT) FROM payment_landing
