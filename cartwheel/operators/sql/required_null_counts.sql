-- Null count of every column of the five core tables, rows as stored.
SELECT 'customers' AS table_name, column_name, null_rows FROM (
  UNPIVOT (SELECT COUNT(*) FILTER (WHERE customer_id IS NULL) AS customer_id, COUNT(*) FILTER (WHERE name IS NULL) AS name,
                  COUNT(*) FILTER (WHERE email IS NULL) AS email, COUNT(*) FILTER (WHERE signup_date IS NULL) AS signup_date,
                  COUNT(*) FILTER (WHERE country IS NULL) AS country, COUNT(*) FILTER (WHERE is_premium IS NULL) AS is_premium FROM customers)
  ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
UNION ALL
SELECT 'products', column_name, null_rows FROM (
  UNPIVOT (SELECT COUNT(*) FILTER (WHERE product_id IS NULL) AS product_id, COUNT(*) FILTER (WHERE sku IS NULL) AS sku,
                  COUNT(*) FILTER (WHERE name IS NULL) AS name, COUNT(*) FILTER (WHERE category IS NULL) AS category,
                  COUNT(*) FILTER (WHERE price IS NULL) AS price, COUNT(*) FILTER (WHERE cost IS NULL) AS cost,
                  COUNT(*) FILTER (WHERE created_at IS NULL) AS created_at FROM products)
  ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
UNION ALL
SELECT 'shop_orders', column_name, null_rows FROM (
  UNPIVOT (SELECT COUNT(*) FILTER (WHERE order_id IS NULL) AS order_id, COUNT(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
                  COUNT(*) FILTER (WHERE order_date IS NULL) AS order_date, COUNT(*) FILTER (WHERE status IS NULL) AS status,
                  COUNT(*) FILTER (WHERE total_amount IS NULL) AS total_amount,
                  COUNT(*) FILTER (WHERE shipping_country IS NULL) AS shipping_country FROM shop_orders)
  ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
UNION ALL
SELECT 'order_items', column_name, null_rows FROM (
  UNPIVOT (SELECT COUNT(*) FILTER (WHERE order_item_id IS NULL) AS order_item_id, COUNT(*) FILTER (WHERE order_id IS NULL) AS order_id,
                  COUNT(*) FILTER (WHERE product_id IS NULL) AS product_id, COUNT(*) FILTER (WHERE quantity IS NULL) AS quantity,
                  COUNT(*) FILTER (WHERE unit_price IS NULL) AS unit_price FROM order_items)
  ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
UNION ALL
SELECT 'reviews', column_name, null_rows FROM (
  UNPIVOT (SELECT COUNT(*) FILTER (WHERE review_id IS NULL) AS review_id, COUNT(*) FILTER (WHERE product_id IS NULL) AS product_id,
                  COUNT(*) FILTER (WHERE customer_id IS NULL) AS customer_id, COUNT(*) FILTER (WHERE rating IS NULL) AS rating,
                  COUNT(*) FILTER (WHERE review_text IS NULL) AS review_text, COUNT(*) FILTER (WHERE created_at IS NULL) AS created_at FROM reviews)
  ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
