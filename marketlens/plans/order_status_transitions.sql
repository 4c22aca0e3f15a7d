-- Per forward lifecycle step over staged order rows with both times set: rows, mean and
-- longest hours between the two times (half away from zero to 2 decimals; negative when a
-- step runs backwards).
WITH pairs AS (
    SELECT 1 AS step_order, 'created' AS from_status, 'approved' AS to_status,
           CAST(epoch(approved_at) - epoch(ordered_at) AS BIGINT) AS seconds FROM stg_orders
    UNION ALL SELECT 2, 'approved', 'shipped',
           CAST(epoch(shipped_at) - epoch(approved_at) AS BIGINT) FROM stg_orders
    UNION ALL SELECT 3, 'shipped', 'delivered',
           CAST(epoch(delivered_at) - epoch(shipped_at) AS BIGINT) FROM stg_orders
)
SELECT CAST(step_order AS INTEGER) AS step_order, from_status, to_status,
       CAST(count(seconds) AS BIGINT) AS orders,
       CASE WHEN count(seconds) = 0 THEN NULL ELSE
       CAST(CAST(sign(sum(seconds)) * ((2 * abs(CAST(sum(seconds) AS HUGEINT)) * 100 + count(seconds) * 3600)
                 // (2 * count(seconds) * 3600)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END
           AS avg_hours,
       CASE WHEN count(seconds) = 0 THEN NULL ELSE
       CAST(CAST(sign(max(seconds)) * ((2 * abs(CAST(max(seconds) AS HUGEINT)) * 100 + 3600) // 7200)
                 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS max_hours
FROM pairs
GROUP BY 1, 2, 3
