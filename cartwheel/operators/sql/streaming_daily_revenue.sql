-- Completed-order count and revenue per order day.
WITH o AS (SELECT DISTINCT order_id, order_date, total_amount FROM shop_orders WHERE status IN ('paid', 'shipped') AND order_date IS NOT NULL)
SELECT CAST(order_date AS DATE) AS order_day, COUNT(*) AS orders, CAST(coalesce(SUM(total_amount), 0) AS DECIMAL(20,2)) AS revenue FROM o GROUP BY 1
