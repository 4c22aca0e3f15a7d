-- Per topic and UTC arrival day over distinct messages of the three topics: messages,
-- those that are not JSON objects with an order id, and retries (the same payload text as
-- an earlier message of the topic by time, partition and offset).
WITH once AS (
    SELECT DISTINCT * FROM order_messages
    WHERE topic IN ('shop.orders', 'shop.order_items', 'shop.payments')
),
flagged AS (
    SELECT *,
           json_extract_string(CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT'
                                    THEN value END END, '$.order_id') IS NULL AS rejected,
           row_number() OVER (PARTITION BY topic, value
                              ORDER BY msg_ts, msg_partition, msg_offset) > 1 AS retry
    FROM once
)
SELECT topic, CAST(timezone('UTC', msg_ts) AS DATE) AS arrival_day,
       CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE rejected) AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE retry) AS BIGINT) AS retries
FROM flagged
GROUP BY 1, 2
