-- Completed-order revenue per day with its running total.
WITH o AS (SELECT DISTINCT order_id, order_date, total_amount FROM shop_orders WHERE status IN ('paid', 'shipped') AND order_date IS NOT NULL),
d AS (SELECT CAST(order_date AS DATE) AS order_day, COUNT(*) AS orders, coalesce(SUM(total_amount), 0) AS revenue FROM o GROUP BY 1)
SELECT order_day, orders, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST(SUM(revenue) OVER (ORDER BY order_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS running_revenue
FROM d
