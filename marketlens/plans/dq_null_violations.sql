-- NULL rows of every declared not-null rule.
SELECT 'stg_orders' AS model, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failures FROM stg_orders
UNION ALL SELECT 'stg_orders', 'customer_id', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM stg_orders
UNION ALL SELECT 'stg_orders', 'order_status', CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) FROM stg_orders
UNION ALL SELECT 'stg_orders', 'ordered_at', CAST(count(*) FILTER (WHERE ordered_at IS NULL) AS BIGINT) FROM stg_orders
UNION ALL SELECT 'stg_payments', 'order_id', CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) FROM stg_payments
UNION ALL SELECT 'stg_payments', 'payment_value', CAST(count(*) FILTER (WHERE payment_value IS NULL) AS BIGINT) FROM stg_payments
UNION ALL SELECT 'stg_order_items', 'order_id', CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) FROM stg_order_items
UNION ALL SELECT 'stg_order_items', 'product_id', CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) FROM stg_order_items
UNION ALL SELECT 'stg_order_items', 'price', CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) FROM stg_order_items
UNION ALL SELECT 'stg_order_items', 'freight_value', CAST(count(*) FILTER (WHERE freight_value IS NULL) AS BIGINT) FROM stg_order_items
UNION ALL SELECT 'stg_order_items', 'total_price', CAST(count(*) FILTER (WHERE total_price IS NULL) AS BIGINT) FROM stg_order_items
UNION ALL SELECT 'stg_customers', 'customer_id', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM stg_customers
UNION ALL SELECT 'stg_products', 'product_id', CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) FROM stg_products
UNION ALL SELECT 'stg_products', 'category', CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) FROM stg_products
UNION ALL SELECT 'mart_revenue', 'month', CAST(count(*) FILTER (WHERE month IS NULL) AS BIGINT) FROM mart_revenue
UNION ALL SELECT 'mart_revenue', 'revenue', CAST(count(*) FILTER (WHERE revenue IS NULL) AS BIGINT) FROM mart_revenue
UNION ALL SELECT 'mart_dau', 'day', CAST(count(*) FILTER (WHERE day IS NULL) AS BIGINT) FROM mart_dau
UNION ALL SELECT 'mart_cohorts', 'cohort_month', CAST(count(*) FILTER (WHERE cohort_month IS NULL) AS BIGINT) FROM mart_cohorts
UNION ALL SELECT 'mart_cohorts', 'order_month', CAST(count(*) FILTER (WHERE order_month IS NULL) AS BIGINT) FROM mart_cohorts
UNION ALL SELECT 'mart_cohorts', 'months_since_first', CAST(count(*) FILTER (WHERE months_since_first IS NULL) AS BIGINT) FROM mart_cohorts
UNION ALL SELECT 'mart_funnel', 'stage', CAST(count(*) FILTER (WHERE stage IS NULL) AS BIGINT) FROM mart_funnel
UNION ALL SELECT 'mart_top_products', 'category', CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) FROM mart_top_products
