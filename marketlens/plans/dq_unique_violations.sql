-- Values occurring in two or more rows under a declared uniqueness rule.
SELECT 'stg_orders' AS model, 'order_id' AS column_name, order_id AS value, CAST(count(*) AS BIGINT) AS n
FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'stg_customers', 'customer_id', customer_id, CAST(count(*) AS BIGINT)
FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'stg_products', 'product_id', product_id, CAST(count(*) AS BIGINT)
FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'mart_revenue', 'month', strftime(month, '%Y-%m-%d'), CAST(count(*) AS BIGINT)
FROM mart_revenue WHERE month IS NOT NULL GROUP BY month HAVING count(*) > 1
UNION ALL SELECT 'mart_dau', 'day', strftime(day, '%Y-%m-%d'), CAST(count(*) AS BIGINT)
FROM mart_dau WHERE day IS NOT NULL GROUP BY day HAVING count(*) > 1
UNION ALL SELECT 'mart_funnel', 'stage', stage, CAST(count(*) AS BIGINT)
FROM mart_funnel WHERE stage IS NOT NULL GROUP BY stage HAVING count(*) > 1
UNION ALL SELECT 'mart_top_products', 'category', category, CAST(count(*) AS BIGINT)
FROM mart_top_products WHERE category IS NOT NULL GROUP BY category HAVING count(*) > 1
