-- Orders per month and stored status text with the share of the month.
WITH o AS (SELECT DISTINCT order_id, strftime(order_date, '%Y-%m') AS month, status FROM shop_orders),
g AS (SELECT month, status, COUNT(*) AS orders FROM o GROUP BY month, status),
t AS (SELECT *, SUM(orders) OVER (PARTITION BY month) AS total FROM g)
SELECT month, status, orders, CAST(((20000 * orders + total) // (2 * total)) / 100.0 AS DECIMAL(10,2)) AS share_pct FROM t
