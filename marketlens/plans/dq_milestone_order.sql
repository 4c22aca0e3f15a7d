-- Staged rows whose later milestone is set strictly before the earlier one, per check.
SELECT 'approved_before_purchase' AS check_name, CAST(count(*) FILTER (WHERE approved_at < ordered_at) AS BIGINT) AS failures FROM stg_orders
UNION ALL SELECT 'shipped_before_approved', CAST(count(*) FILTER (WHERE shipped_at < approved_at) AS BIGINT) FROM stg_orders
UNION ALL SELECT 'delivered_before_shipped', CAST(count(*) FILTER (WHERE delivered_at < shipped_at) AS BIGINT) FROM stg_orders
UNION ALL SELECT 'delivered_before_purchase', CAST(count(*) FILTER (WHERE delivered_at < ordered_at) AS BIGINT) FROM stg_orders
