-- Orders present in both order_totals and stg_payments whose paid sum differs from the
-- amount due, or whose amount due is NULL.
SELECT t.order_id, t.payment_value AS due, p.paid,
       CAST(p.paid - t.payment_value AS DECIMAL(18,2)) AS diff
FROM order_totals AS t
JOIN (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(18,2)) AS paid
      FROM stg_payments GROUP BY order_id) AS p ON t.order_id = p.order_id
WHERE t.payment_value IS NULL OR p.paid <> t.payment_value
