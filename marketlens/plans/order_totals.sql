-- Amount due per order: sum of line totals (price plus freight), and line count.
SELECT order_id, CAST(sum(total_price) AS DECIMAL(18,2)) AS payment_value,
       CAST(count(*) AS BIGINT) AS items
FROM stg_order_items
GROUP BY order_id
