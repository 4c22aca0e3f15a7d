-- The funnel's four rows in stage order.
SELECT stage, users, conversion_pct FROM mart_funnel ORDER BY stage_order
