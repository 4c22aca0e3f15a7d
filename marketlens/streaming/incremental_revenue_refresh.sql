-- Months whose revenue row changes once the message log has landed.
SELECT coalesce(a.month, b.month) AS month, a.orders AS orders_before, b.orders AS orders_after,
       a.revenue AS revenue_before, b.revenue AS revenue_after
FROM (SELECT *, true AS stored FROM mart_revenue) a
FULL JOIN (SELECT *, true AS stored FROM late_event_refresh) b ON a.month IS NOT DISTINCT FROM b.month
WHERE a IS DISTINCT FROM b
