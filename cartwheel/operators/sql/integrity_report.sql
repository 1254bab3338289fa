-- Row counts, null foreign keys, orphaned references and drifted totals.
WITH s AS (SELECT order_id, SUM(quantity * unit_price) AS s FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
o AS (SELECT DISTINCT order_id, total_amount FROM shop_orders WHERE total_amount IS NOT NULL),
orph AS (
  SELECT 'shop_orders.customer_id' AS relation, COUNT(*) AS violations FROM shop_orders
   WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'order_items.order_id', COUNT(*) FROM order_items
   WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'order_items.product_id', COUNT(*) FROM order_items
   WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'reviews.product_id', COUNT(*) FROM reviews
   WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'reviews.customer_id', COUNT(*) FROM reviews
   WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))
SELECT 'row_count' AS section, 'customers' AS subject, COUNT(*) AS value FROM customers
UNION ALL SELECT 'row_count', 'products', COUNT(*) FROM products
UNION ALL SELECT 'row_count', 'shop_orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'row_count', 'order_items', COUNT(*) FROM order_items
UNION ALL SELECT 'row_count', 'reviews', COUNT(*) FROM reviews
UNION ALL SELECT 'null_keys', 'shop_orders.customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM shop_orders
UNION ALL SELECT 'null_keys', 'order_items.order_id_or_product_id', COUNT(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL) FROM order_items
UNION ALL SELECT 'null_keys', 'reviews.product_id_or_customer_id', COUNT(*) FILTER (WHERE product_id IS NULL OR customer_id IS NULL) FROM reviews
UNION ALL SELECT 'orphans', relation, violations FROM orph WHERE violations > 0
UNION ALL SELECT 'totals', 'mismatches', COUNT(*) FROM o LEFT JOIN s USING (order_id) WHERE abs(o.total_amount - coalesce(s.s, 0)) > 0.01
