-- Days from the latest purchase to the review, per category.
WITH r AS (SELECT DISTINCT review_id, product_id, customer_id, created_at FROM reviews),
b AS (SELECT DISTINCT o.customer_id, l.product_id, o.order_date FROM order_items l JOIN shop_orders o USING (order_id)
      WHERE o.status IN ('paid', 'shipped', 'returned')),
d AS (SELECT r.review_id, r.product_id, (epoch_us(any_value(r.created_at)) - epoch_us(max(b.order_date))) / 86400e6 AS days
      FROM r JOIN b ON r.customer_id = b.customer_id AND r.product_id = b.product_id AND b.order_date <= r.created_at GROUP BY ALL)
SELECT category, count(*) AS reviews, avg(days) AS avg_days, median(days) AS median_days
FROM d JOIN (SELECT DISTINCT product_id, category FROM products) p USING (product_id) GROUP BY category
