-- Lifetime completed orders, spend and first/last completed order per buyer id.
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date, total_amount FROM shop_orders
           WHERE status IN ('paid', 'shipped') AND customer_id IS NOT NULL)
SELECT customer_id, COUNT(*) AS order_count, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_spend,
       MIN(order_date) AS first_order_at, MAX(order_date) AS last_order_at
FROM o GROUP BY customer_id
