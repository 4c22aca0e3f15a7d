-- Failures of the 31 declared rules: unique = non-null values in two or more rows;
-- accepted_values = distinct non-null values outside the list; not_null and
-- not_null_where = offending rows.
SELECT 'stg_orders' AS model, 'order_id' AS column_name, 'unique' AS rule,
       CAST((SELECT count(*) FROM (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL SELECT 'stg_orders', 'order_id', 'not_null', CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) FROM stg_orders
UNION ALL SELECT 'stg_orders', 'customer_id', 'not_null', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM stg_orders
UNION ALL SELECT 'stg_orders', 'order_status', 'not_null', CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) FROM stg_orders
UNION ALL SELECT 'stg_orders', 'ordered_at', 'not_null', CAST(count(*) FILTER (WHERE ordered_at IS NULL) AS BIGINT) FROM stg_orders
UNION ALL SELECT 'stg_orders', 'order_status', 'accepted_values',
       CAST(count(DISTINCT order_status) FILTER (WHERE order_status NOT IN ('delivered', 'shipped', 'processing', 'invoiced', 'approved', 'created')) AS BIGINT) FROM stg_orders
UNION ALL SELECT 'stg_orders', 'delivery_days', 'not_null_where',
       CAST(count(*) FILTER (WHERE delivered_at IS NOT NULL AND delivery_days IS NULL) AS BIGINT) FROM stg_orders
UNION ALL SELECT 'stg_payments', 'order_id', 'not_null', CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) FROM stg_payments
UNION ALL SELECT 'stg_payments', 'payment_value', 'not_null', CAST(count(*) FILTER (WHERE payment_value IS NULL) AS BIGINT) FROM stg_payments
UNION ALL SELECT 'stg_order_items', 'order_id', 'not_null', CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) FROM stg_order_items
UNION ALL SELECT 'stg_order_items', 'product_id', 'not_null', CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) FROM stg_order_items
UNION ALL SELECT 'stg_order_items', 'price', 'not_null', CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) FROM stg_order_items
UNION ALL SELECT 'stg_order_items', 'freight_value', 'not_null', CAST(count(*) FILTER (WHERE freight_value IS NULL) AS BIGINT) FROM stg_order_items
UNION ALL SELECT 'stg_order_items', 'total_price', 'not_null', CAST(count(*) FILTER (WHERE total_price IS NULL) AS BIGINT) FROM stg_order_items
UNION ALL SELECT 'stg_customers', 'customer_id', 'unique',
       CAST((SELECT count(*) FROM (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'stg_customers', 'customer_id', 'not_null', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM stg_customers
UNION ALL SELECT 'stg_products', 'product_id', 'unique',
       CAST((SELECT count(*) FROM (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'stg_products', 'product_id', 'not_null', CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) FROM stg_products
UNION ALL SELECT 'stg_products', 'category', 'not_null', CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) FROM stg_products
UNION ALL SELECT 'mart_revenue', 'month', 'unique',
       CAST((SELECT count(*) FROM (SELECT month FROM mart_revenue WHERE month IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'mart_revenue', 'month', 'not_null', CAST(count(*) FILTER (WHERE month IS NULL) AS BIGINT) FROM mart_revenue
UNION ALL SELECT 'mart_revenue', 'revenue', 'not_null', CAST(count(*) FILTER (WHERE revenue IS NULL) AS BIGINT) FROM mart_revenue
UNION ALL SELECT 'mart_dau', 'day', 'unique',
       CAST((SELECT count(*) FROM (SELECT day FROM mart_dau WHERE day IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'mart_dau', 'day', 'not_null', CAST(count(*) FILTER (WHERE day IS NULL) AS BIGINT) FROM mart_dau
UNION ALL SELECT 'mart_cohorts', 'cohort_month', 'not_null', CAST(count(*) FILTER (WHERE cohort_month IS NULL) AS BIGINT) FROM mart_cohorts
UNION ALL SELECT 'mart_cohorts', 'order_month', 'not_null', CAST(count(*) FILTER (WHERE order_month IS NULL) AS BIGINT) FROM mart_cohorts
UNION ALL SELECT 'mart_cohorts', 'months_since_first', 'not_null', CAST(count(*) FILTER (WHERE months_since_first IS NULL) AS BIGINT) FROM mart_cohorts
UNION ALL SELECT 'mart_funnel', 'stage', 'unique',
       CAST((SELECT count(*) FROM (SELECT stage FROM mart_funnel WHERE stage IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'mart_funnel', 'stage', 'not_null', CAST(count(*) FILTER (WHERE stage IS NULL) AS BIGINT) FROM mart_funnel
UNION ALL SELECT 'mart_top_products', 'category', 'unique',
       CAST((SELECT count(*) FROM (SELECT category FROM mart_top_products WHERE category IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'mart_top_products', 'category', 'not_null', CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) FROM mart_top_products
