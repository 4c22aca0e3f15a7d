-- Per seller and buyer state: lines, mean distance, freight and delivery days, and late lines.
WITH pairs AS (
    SELECT s.seller_state, b.customer_state, i.freight_value, o.delivery_days,
           o.delivered_at::DATE > o.estimated_at::DATE AS late,
           sin(radians(t.lat - f.lat) / 2) ** 2
               + cos(radians(f.lat)) * cos(radians(t.lat)) * sin(radians(t.lng - f.lng) / 2) ** 2 AS square
    FROM stg_order_items i JOIN stg_orders o USING (order_id) JOIN sellers s USING (seller_id)
    JOIN buyers b USING (customer_id)
    LEFT JOIN zip_centroids f ON f.geolocation_zip_code_prefix = s.seller_zip_code_prefix
    LEFT JOIN zip_centroids t ON t.geolocation_zip_code_prefix = b.customer_zip_code_prefix
)
SELECT seller_state, customer_state, count(*) AS lines,
       avg(6371.0 * 2 * asin(sqrt(CASE WHEN square > 1 THEN 1 ELSE square END))) AS avg_distance_km,
       avg(freight_value) AS avg_freight, avg(delivery_days) AS avg_delivery_days,
       count(*) FILTER (late) AS late_lines
FROM pairs GROUP BY ALL
