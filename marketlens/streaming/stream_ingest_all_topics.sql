-- Per topic: distinct messages that land (JSON objects with an order id) and the rest.
SELECT t.topic,
       CAST(count(m.topic) FILTER (WHERE m.ok) AS BIGINT) AS landed,
       CAST(count(m.topic) FILTER (WHERE NOT m.ok) AS BIGINT) AS rejected
FROM (VALUES ('shop.orders'), ('shop.order_items'), ('shop.payments')) AS t(topic)
LEFT JOIN (
    SELECT topic, json_extract_string(j, '$.order_id') IS NOT NULL AS ok
    FROM (
        SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
        FROM (SELECT DISTINCT * FROM order_messages) AS d
    ) AS decoded
) AS m ON m.topic = t.topic
GROUP BY t.topic
