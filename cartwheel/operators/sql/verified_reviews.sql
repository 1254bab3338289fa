-- Reviews whose author bought the product on or before writing them.
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders
           WHERE status IN ('paid', 'shipped', 'returned') AND customer_id IS NOT NULL AND order_date IS NOT NULL),
b AS (SELECT o.customer_id, i.product_id, MIN(o.order_date) AS first_bought FROM order_items i JOIN o ON i.order_id = o.order_id
      GROUP BY 1, 2),
r AS (SELECT DISTINCT review_id, product_id, customer_id, created_at FROM reviews)
SELECT r.review_id, coalesce(b.first_bought <= r.created_at, false) AS verified
FROM r LEFT JOIN b ON r.customer_id = b.customer_id AND r.product_id = b.product_id
