-- Per seller over item-order pairs with both times: pairs, shipped after the limit, share.
SELECT seller_id, lines, late_lines,
       CAST(CAST((2 * late_lines * 10000 + lines) // (2 * lines) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(18,2)) AS late_pct
FROM (
    SELECT i.seller_id, CAST(count(*) AS BIGINT) AS lines,
           CAST(count(*) FILTER (WHERE o.shipped_at > i.shipping_limit_date) AS BIGINT) AS late_lines
    FROM stg_order_items AS i
    JOIN stg_orders AS o ON i.order_id = o.order_id
    WHERE i.shipping_limit_date IS NOT NULL AND o.shipped_at IS NOT NULL
    GROUP BY i.seller_id
) AS per_seller
