-- Share of orders cancelled per shipping country.
WITH o AS (SELECT DISTINCT order_id, status, shipping_country FROM shop_orders),
g AS (SELECT shipping_country, COUNT(*) AS orders, COUNT(*) FILTER (WHERE status = 'cancelled') AS cancelled FROM o GROUP BY shipping_country)
SELECT shipping_country, orders, cancelled, CAST(((20000 * cancelled + orders) // (2 * orders)) / 100.0 AS DECIMAL(10,2)) AS cancel_rate_pct FROM g
