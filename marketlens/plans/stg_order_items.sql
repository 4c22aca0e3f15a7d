-- Priced lines of history and compacted stream; streamed money goes to cents first
-- (shortest decimal text rounded half up), then the price test applies.
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price,
       freight_value, CAST(price + freight_value AS DECIMAL(18,2)) AS total_price
FROM (
    SELECT order_id, order_item_id, product_id, seller_id,
           date_trunc('second', shipping_limit_date) AS shipping_limit_date,
           CAST(price AS DECIMAL(18,2)) AS price,
           CAST(freight_value AS DECIMAL(18,2)) AS freight_value
    FROM order_lines
    UNION ALL
    SELECT order_id, order_item_id, product_id, seller_id,
           CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
                THEN try_strptime(substr(shipping_limit_date, 1, 10) || ' ' || substr(shipping_limit_date, 12, 8), '%Y-%m-%d %H:%M:%S')
                     - to_minutes(CASE WHEN regexp_matches(shipping_limit_date, '[+-]\d{2}:\d{2}$')
                                       THEN (CASE WHEN substr(shipping_limit_date, -6, 1) = '-' THEN -1 ELSE 1 END)
                                            * (CAST(substr(shipping_limit_date, -5, 2) AS BIGINT) * 60 + CAST(substr(shipping_limit_date, -2, 2) AS BIGINT))
                                       ELSE 0 END)
           END AS shipping_limit_date,
           TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2)) AS price,
           TRY_CAST(CAST(freight_value AS VARCHAR) AS DECIMAL(18,2)) AS freight_value
    FROM compact_item_landing
) AS unified
WHERE price > 0
