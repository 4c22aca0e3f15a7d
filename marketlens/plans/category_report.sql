-- The ten leading categories by item revenue, in rank order.
SELECT category, revenue, revenue_share_pct FROM mart_top_products WHERE rank <= 10 ORDER BY rank
