-- Completed-order value of Premium (is_premium exactly 'True') against Regular customers.
WITH o AS (SELECT DISTINCT order_id, customer_id, total_amount FROM shop_orders
           WHERE status IN ('paid', 'shipped') AND customer_id IS NOT NULL),
seg AS (SELECT DISTINCT customer_id, CASE WHEN is_premium = 'True' THEN 'Premium' ELSE 'Regular' END AS customer_segment
        FROM customers),
j AS (SELECT seg.customer_segment, o.* FROM o JOIN seg USING (customer_id)),
g AS (SELECT customer_segment, COUNT(DISTINCT order_id) AS total_orders, COUNT(DISTINCT customer_id) AS unique_customers,
             SUM(total_amount) AS spend, COUNT(total_amount) AS priced FROM j GROUP BY customer_segment)
SELECT customer_segment, total_orders, unique_customers,
       CAST(CASE WHEN priced > 0 THEN sign(spend) * ((2 * abs(CAST(spend * 100 AS HUGEINT)) + priced) // (2 * priced)) END / 100.0 AS DECIMAL(20,2)) AS avg_order_value,
       CAST(spend AS DECIMAL(20,2)) AS total_revenue
FROM g ORDER BY avg_order_value DESC NULLS LAST, customer_segment
