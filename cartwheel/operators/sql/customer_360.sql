-- One profile row per customer id.
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date, status, total_amount FROM shop_orders WHERE customer_id IS NOT NULL),
og AS (SELECT customer_id, COUNT(*) AS all_orders, COUNT(*) FILTER (WHERE status IN ('paid', 'shipped')) AS completed_orders,
              SUM(total_amount) FILTER (WHERE status IN ('paid', 'shipped')) AS spend,
              COUNT(*) FILTER (WHERE status = 'returned') AS returned_orders, MIN(order_date) AS first_order_at, MAX(order_date) AS last_order_at
       FROM o GROUP BY customer_id),
r AS (SELECT DISTINCT review_id, customer_id, rating FROM reviews WHERE customer_id IS NOT NULL),
rg AS (SELECT customer_id, COUNT(*) AS reviews_written, COUNT(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS rated,
              SUM(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS stars FROM r GROUP BY customer_id)
SELECT c.customer_id, coalesce(all_orders, 0) AS all_orders, coalesce(completed_orders, 0) AS completed_orders,
       CAST(coalesce(spend, 0) AS DECIMAL(20,2)) AS completed_spend, coalesce(returned_orders, 0) AS returned_orders,
       first_order_at, last_order_at, coalesce(reviews_written, 0) AS reviews_written,
       CAST(CASE WHEN rated > 0 THEN ((200 * stars + rated) // (2 * rated)) / 100.0 END AS DECIMAL(10,2)) AS avg_rating_given
FROM (SELECT DISTINCT customer_id FROM customers) c LEFT JOIN og USING (customer_id) LEFT JOIN rg USING (customer_id)
