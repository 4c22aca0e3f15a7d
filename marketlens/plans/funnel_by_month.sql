-- The four funnel stages per purchase month, percent of the month's largest stage.
SELECT month, stage_order, stage, users,
       CASE WHEN top = 0 THEN NULL
            ELSE CAST(CAST((2 * users * 10000 + top) // (2 * top) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))
       END AS conversion_pct
FROM (
    SELECT month, stage_order, stage, users, max(users) OVER (PARTITION BY month) AS top
    FROM (
        SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month,
               CAST(count(DISTINCT order_id) AS BIGINT) AS created,
               CAST(count(approved_at) AS BIGINT) AS approved,
               CAST(count(shipped_at) AS BIGINT) AS shipped,
               CAST(count(delivered_at) AS BIGINT) AS delivered
        FROM stg_orders
        WHERE ordered_at IS NOT NULL
        GROUP BY 1
    ) AS counts
    CROSS JOIN LATERAL (
        VALUES (CAST(1 AS INTEGER), 'created', created), (2, 'approved', approved),
               (3, 'shipped', shipped), (4, 'delivered', delivered)
    ) AS s(stage_order, stage, users)
) AS stages
