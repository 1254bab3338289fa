-- Child rows (as stored) whose reference is null or has no parent.
WITH v AS (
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
SELECT relation, violations FROM v WHERE violations > 0
