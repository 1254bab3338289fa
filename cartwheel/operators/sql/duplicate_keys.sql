-- Key values on more than one stored row, with the number of distinct whole rows among them.
SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS key_value,
       COUNT(*) AS occurrences, COUNT(DISTINCT c) AS distinct_rows
FROM (SELECT customer_id, customers AS c FROM customers) WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'products', 'product_id', CAST(product_id AS VARCHAR), COUNT(*), COUNT(DISTINCT c)
FROM (SELECT product_id, products AS c FROM products) WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'products', 'sku', sku, COUNT(*), COUNT(DISTINCT c)
FROM (SELECT sku, products AS c FROM products) WHERE sku IS NOT NULL GROUP BY sku HAVING COUNT(*) > 1
UNION ALL
SELECT 'shop_orders', 'order_id', CAST(order_id AS VARCHAR), COUNT(*), COUNT(DISTINCT c)
FROM (SELECT order_id, shop_orders AS c FROM shop_orders) WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'order_items', 'order_item_id', CAST(order_item_id AS VARCHAR), COUNT(*), COUNT(DISTINCT c)
FROM (SELECT order_item_id, order_items AS c FROM order_items) WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'reviews', 'review_id', CAST(review_id AS VARCHAR), COUNT(*), COUNT(DISTINCT c)
FROM (SELECT review_id, reviews AS c FROM reviews) WHERE review_id IS NOT NULL GROUP BY review_id HAVING COUNT(*) > 1
