-- Completed orders, buyers, revenue and mean order value per shipping country.
WITH o AS (SELECT DISTINCT order_id, customer_id, total_amount, shipping_country FROM shop_orders
           WHERE status IN ('paid', 'shipped')),
g AS (SELECT shipping_country, COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS buyers,
             SUM(total_amount) AS spend, COUNT(total_amount) AS priced FROM o GROUP BY shipping_country)
SELECT shipping_country, orders, buyers, CAST(spend AS DECIMAL(20,2)) AS revenue,
       CAST(CASE WHEN priced > 0 THEN sign(spend) * ((2 * abs(CAST(spend * 100 AS HUGEINT)) + priced) // (2 * priced)) END / 100.0 AS DECIMAL(20,2)) AS avg_order_value
FROM g
