-- Every seller with staged items, ranked by item revenue, ties by seller id.
SELECT i.seller_id, s.seller_state, i.orders, i.items, i.revenue, i.freight,
       CAST(row_number() OVER (ORDER BY i.revenue DESC, i.seller_id ASC) AS BIGINT) AS rank
FROM (
    SELECT seller_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
           CAST(count(*) AS BIGINT) AS items,
           CAST(sum(price) AS DECIMAL(18,2)) AS revenue,
           CAST(sum(freight_value) AS DECIMAL(18,2)) AS freight
    FROM stg_order_items
    GROUP BY seller_id
) AS i
LEFT JOIN sellers AS s ON i.seller_id = s.seller_id
