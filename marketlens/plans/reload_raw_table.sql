-- The raw order-items table after two reloads holds the fresh load once.
SELECT * FROM order_lines
