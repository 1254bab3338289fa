-- Counts that replacing every id by a pseudonym must not change.
WITH k AS (SELECT DISTINCT customer_id FROM customers),
t AS (SELECT 'customers' AS table_name, customer_id FROM customers UNION ALL SELECT 'shop_orders', customer_id FROM shop_orders
      UNION ALL SELECT 'reviews', customer_id FROM reviews)
SELECT table_name, count(*) AS row_count, count(DISTINCT t.customer_id) AS customer_count, count(DISTINCT k.customer_id) AS known_customers
FROM t LEFT JOIN k USING (customer_id) GROUP BY table_name
