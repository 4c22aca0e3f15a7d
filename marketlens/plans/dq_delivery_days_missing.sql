-- Staged rows with a delivery time and no delivery days.
SELECT CAST(count(*) FILTER (WHERE delivered_at IS NOT NULL AND delivery_days IS NULL) AS BIGINT) AS failures
FROM stg_orders
