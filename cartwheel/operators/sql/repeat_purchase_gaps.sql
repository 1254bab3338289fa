-- Days between consecutive completed orders per repeat buyer.
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders
           WHERE status IN ('paid', 'shipped') AND customer_id IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT customer_id, (epoch_us(order_date) - epoch_us(lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id))) / 86400000000.0 AS gap
      FROM o)
SELECT customer_id, COUNT(*) AS orders, AVG(gap) AS avg_gap_days, MIN(gap) AS min_gap_days, MAX(gap) AS max_gap_days
FROM g GROUP BY customer_id HAVING COUNT(*) >= 2
