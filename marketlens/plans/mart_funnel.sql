-- Four stages: distinct orders created, then rows with approval, carrier and delivery
-- times; percent of the largest stage, half up to 2 decimals, NULL when it is 0.
SELECT stage_order, stage, users,
       CASE WHEN top = 0 THEN NULL
            ELSE CAST(CAST((2 * users * 10000 + top) // (2 * top) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))
       END AS conversion_pct
FROM (
    SELECT stage_order, stage, users, max(users) OVER () AS top
    FROM (
        SELECT CAST(1 AS INTEGER) AS stage_order, 'created' AS stage,
               CAST(count(DISTINCT order_id) AS BIGINT) AS users FROM stg_orders
        UNION ALL
        SELECT 2, 'approved', CAST(count(approved_at) AS BIGINT) FROM stg_orders
        UNION ALL
        SELECT 3, 'shipped', CAST(count(shipped_at) AS BIGINT) FROM stg_orders
        UNION ALL
        SELECT 4, 'delivered', CAST(count(delivered_at) AS BIGINT) FROM stg_orders
    ) AS stages
) AS with_top
