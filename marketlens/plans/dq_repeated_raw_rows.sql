-- Stored rows and exact repeats (rows minus distinct rows) of each raw and landing table.
SELECT 'order_history' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_history)) AS BIGINT) AS repeated FROM order_history
UNION ALL SELECT 'payment_history', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_history)) FROM payment_history
UNION ALL SELECT 'order_reviews', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) FROM order_reviews
UNION ALL SELECT 'buyers', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM buyers)) FROM buyers
UNION ALL SELECT 'zip_points', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM zip_points)) FROM zip_points
UNION ALL SELECT 'order_lines', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) FROM order_lines
UNION ALL SELECT 'products', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) FROM products
UNION ALL SELECT 'sellers', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) FROM sellers
UNION ALL SELECT 'order_landing', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_landing)) FROM order_landing
UNION ALL SELECT 'line_landing', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM line_landing)) FROM line_landing
UNION ALL SELECT 'payment_landing', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_landing)) FROM payment_landing
