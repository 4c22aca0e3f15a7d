-- Top 20 categories by item revenue (price only), with distinct orders, mean price and
-- share of the revenue of all categories; ties ranked by category text.
SELECT rank, category, orders, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(CAST((2 * cents + items) // (2 * items) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_price,
       CAST(CAST((2 * cents * 10000 + total_cents) // (2 * total_cents) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))
           AS revenue_share_pct
FROM (
    SELECT CAST(row_number() OVER (ORDER BY revenue DESC, category ASC) AS BIGINT) AS rank,
           category, orders, revenue, cents, items,
           sum(cents) OVER () AS total_cents
    FROM (
        SELECT p.category, CAST(count(DISTINCT i.order_id) AS BIGINT) AS orders,
               sum(i.price) AS revenue, CAST(sum(i.price) * 100 AS HUGEINT) AS cents,
               CAST(count(*) AS HUGEINT) AS items
        FROM stg_order_items AS i
        JOIN stg_products AS p ON i.product_id = p.product_id
        GROUP BY p.category
    ) AS per_category
) AS ranked
WHERE rank <= 20
