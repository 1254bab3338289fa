-- Stored rows with a missing foreign key.
SELECT 'shop_orders.customer_id' AS check_name, COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM shop_orders
UNION ALL SELECT 'order_items.order_id_or_product_id', COUNT(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL) FROM order_items
UNION ALL SELECT 'reviews.product_id_or_customer_id', COUNT(*) FILTER (WHERE product_id IS NULL OR customer_id IS NULL) FROM reviews
