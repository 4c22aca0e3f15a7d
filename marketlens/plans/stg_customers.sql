-- Customers with an id; zip prefix dropped.
SELECT customer_id, customer_unique_id, customer_city, customer_state
FROM buyers
WHERE customer_id IS NOT NULL
