-- Rows and values behind each lookup.
SELECT 'order_items' AS table_name, 'order_id' AS lookup_column, count(*) AS row_count, count(DISTINCT order_id) AS value_count FROM order_items
UNION ALL SELECT 'order_items', 'product_id', count(*), count(DISTINCT product_id) FROM order_items
UNION ALL SELECT 'reviews', 'product_id', count(*), count(DISTINCT product_id) FROM reviews
UNION ALL SELECT 'reviews', 'customer_id', count(*), count(DISTINCT customer_id) FROM reviews
