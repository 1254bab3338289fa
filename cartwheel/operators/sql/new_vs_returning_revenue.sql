-- Monthly completed-order buyers and revenue: first-time against returning buyers.
WITH o AS (SELECT DISTINCT order_id, customer_id, strftime(order_date, '%Y-%m') AS month, total_amount FROM shop_orders
           WHERE status IN ('paid', 'shipped') AND customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, MIN(month) AS first_month FROM o GROUP BY customer_id),
j AS (SELECT o.*, o.month = f.first_month AS is_new FROM o JOIN f USING (customer_id))
SELECT month, COUNT(DISTINCT customer_id) FILTER (WHERE is_new) AS new_customers,
       COUNT(DISTINCT customer_id) FILTER (WHERE NOT is_new) AS returning_customers,
       CAST(coalesce(SUM(total_amount) FILTER (WHERE is_new), 0) AS DECIMAL(20,2)) AS new_revenue,
       CAST(coalesce(SUM(total_amount) FILTER (WHERE NOT is_new), 0) AS DECIMAL(20,2)) AS returning_revenue
FROM j GROUP BY month
