-- Rows of each stored mart.
SELECT 'mart_revenue' AS model, CAST(count(*) AS BIGINT) AS rows FROM mart_revenue
UNION ALL SELECT 'mart_dau', CAST(count(*) AS BIGINT) FROM mart_dau
UNION ALL SELECT 'mart_cohorts', CAST(count(*) AS BIGINT) FROM mart_cohorts
UNION ALL SELECT 'mart_funnel', CAST(count(*) AS BIGINT) FROM mart_funnel
UNION ALL SELECT 'mart_top_products', CAST(count(*) AS BIGINT) FROM mart_top_products
