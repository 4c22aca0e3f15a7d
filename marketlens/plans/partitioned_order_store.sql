-- Per stored month partition (yyyyMM of the purchase time): staged rows and distinct orders.
SELECT CAST(year(ordered_at) * 100 + month(ordered_at) AS INTEGER) AS ym,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM stg_orders
GROUP BY 1
