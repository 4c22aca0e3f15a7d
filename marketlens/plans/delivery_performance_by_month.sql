-- Per purchase month over rows with delivery days: count, mean days (half away from zero),
-- deliveries dated after the estimate and their share.
SELECT month, delivered,
       CAST(CAST(sign(days) * ((2 * abs(days) * 100 + delivered) // (2 * delivered)) AS DECIMAL(18,0))
            * 0.01 AS DECIMAL(18,2)) AS avg_delivery_days,
       late,
       CAST(CAST((2 * late * 10000 + delivered) // (2 * delivered) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(18,2)) AS late_pct
FROM (
    SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month,
           CAST(count(*) AS BIGINT) AS delivered,
           CAST(sum(delivery_days) AS HUGEINT) AS days,
           CAST(count(*) FILTER (WHERE estimated_at IS NOT NULL
                                   AND CAST(delivered_at AS DATE) > CAST(estimated_at AS DATE))
                AS BIGINT) AS late
    FROM stg_orders
    WHERE delivery_days IS NOT NULL
    GROUP BY 1
) AS monthly
