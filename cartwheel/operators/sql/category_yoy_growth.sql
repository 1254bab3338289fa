-- Category revenue growth of 2026 (whole year) over 2025, completed orders; top 10.
WITH o AS (SELECT DISTINCT order_id, year(order_date) AS yr FROM shop_orders
           WHERE status IN ('paid', 'shipped') AND order_date >= TIMESTAMP '2025-01-01' AND order_date < TIMESTAMP '2027-01-01'),
l AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT product_id, category FROM products),
g AS (SELECT p.category,
             SUM(CASE WHEN o.yr = 2026 THEN l.quantity * l.unit_price END) AS cur,
             SUM(CASE WHEN o.yr = 2025 THEN l.quantity * l.unit_price END) AS prev
      FROM l JOIN o ON l.order_id = o.order_id JOIN p ON l.product_id = p.product_id GROUP BY p.category),
c AS (SELECT category, cur, prev, CAST((cur - prev) * 100 AS HUGEINT) AS dn, CAST(prev * 100 AS HUGEINT) AS dd FROM g WHERE prev > 0)
SELECT category, CAST(cur AS DECIMAL(20,2)) AS current_year_revenue, CAST(prev AS DECIMAL(20,2)) AS previous_year_revenue,
       CAST(sign(dn) * ((20000 * abs(dn) + dd) // (2 * dd)) / 100.0 AS DECIMAL(20,2)) AS yoy_growth_pct
FROM c ORDER BY yoy_growth_pct DESC NULLS LAST, category NULLS LAST LIMIT 10
