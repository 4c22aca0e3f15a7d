-- Staged statuses outside the accepted list (exact text), with row counts.
SELECT order_status AS value, CAST(count(*) AS BIGINT) AS n
FROM stg_orders
WHERE order_status IS NOT NULL
  AND order_status NOT IN ('delivered', 'shipped', 'processing', 'invoiced', 'approved', 'created')
GROUP BY order_status
