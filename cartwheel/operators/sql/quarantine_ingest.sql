-- Rejected keys per table with the first failing reason; parents are decided before children.
WITH c AS (SELECT DISTINCT * FROM customers),
c_r AS (SELECT c.customer_id AS k, n, CASE WHEN n > 1 THEN 'conflicting_key'
          WHEN customer_id IS NULL OR name IS NULL OR email IS NULL OR signup_date IS NULL OR country IS NULL OR is_premium IS NULL THEN 'null_field' END AS reason
        FROM c JOIN (SELECT customer_id, COUNT(*) AS n FROM c GROUP BY 1) USING (customer_id)),
c_ok AS (SELECT k FROM c_r WHERE reason IS NULL),
p AS (SELECT DISTINCT * FROM products),
p_r AS (SELECT product_id AS k, n, CASE WHEN n > 1 THEN 'conflicting_key'
          WHEN sku IS NULL OR name IS NULL OR category IS NULL OR price IS NULL OR cost IS NULL OR created_at IS NULL THEN 'null_field' END AS reason
        FROM p JOIN (SELECT product_id, COUNT(*) AS n FROM p GROUP BY 1) USING (product_id)),
p_ok AS (SELECT k FROM p_r WHERE reason IS NULL),
o AS (SELECT DISTINCT * FROM shop_orders),
o_r AS (SELECT order_id AS k, n, CASE WHEN n > 1 THEN 'conflicting_key'
          WHEN customer_id IS NULL OR order_date IS NULL OR status IS NULL OR total_amount IS NULL OR shipping_country IS NULL THEN 'null_field'
          WHEN customer_id NOT IN (SELECT k FROM c_ok) THEN 'orphan' END AS reason
        FROM o JOIN (SELECT order_id, COUNT(*) AS n FROM o GROUP BY 1) USING (order_id)),
o_ok AS (SELECT k FROM o_r WHERE reason IS NULL),
i AS (SELECT DISTINCT * FROM order_items),
i_r AS (SELECT order_item_id AS k, n, CASE WHEN n > 1 THEN 'conflicting_key'
          WHEN order_id IS NULL OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL THEN 'null_field'
          WHEN order_id NOT IN (SELECT k FROM o_ok) OR product_id NOT IN (SELECT k FROM p_ok) THEN 'orphan' END AS reason
        FROM i JOIN (SELECT order_item_id, COUNT(*) AS n FROM i GROUP BY 1) USING (order_item_id)),
r AS (SELECT DISTINCT * FROM reviews),
r_r AS (SELECT review_id AS k, n, CASE WHEN n > 1 THEN 'conflicting_key'
          WHEN product_id IS NULL OR customer_id IS NULL OR rating IS NULL OR review_text IS NULL OR created_at IS NULL THEN 'null_field'
          WHEN rating < 1 OR rating > 5 THEN 'bad_rating'
          WHEN product_id NOT IN (SELECT k FROM p_ok) OR customer_id NOT IN (SELECT k FROM c_ok) THEN 'orphan' END AS reason
        FROM r JOIN (SELECT review_id, COUNT(*) AS n FROM r GROUP BY 1) USING (review_id))
SELECT DISTINCT 'customers' AS table_name, CAST(k AS VARCHAR) AS row_key, reason, n AS rows FROM c_r WHERE reason IS NOT NULL
UNION ALL SELECT DISTINCT 'products', CAST(k AS VARCHAR), reason, n FROM p_r WHERE reason IS NOT NULL
UNION ALL SELECT DISTINCT 'shop_orders', CAST(k AS VARCHAR), reason, n FROM o_r WHERE reason IS NOT NULL
UNION ALL SELECT DISTINCT 'order_items', CAST(k AS VARCHAR), reason, n FROM i_r WHERE reason IS NOT NULL
UNION ALL SELECT DISTINCT 'reviews', CAST(k AS VARCHAR), reason, n FROM r_r WHERE reason IS NOT NULL
