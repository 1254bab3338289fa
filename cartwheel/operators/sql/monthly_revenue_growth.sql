-- Completed-order revenue per month and change from the calendar month before.
WITH o AS (SELECT DISTINCT order_id, order_date, total_amount FROM shop_orders WHERE status IN ('paid', 'shipped') AND order_date IS NOT NULL),
m AS (SELECT date_trunc('month', order_date) AS m, coalesce(SUM(total_amount), 0) AS revenue FROM o GROUP BY 1),
j AS (SELECT a.m, a.revenue, b.revenue AS prev, CAST((a.revenue - b.revenue) * 100 AS HUGEINT) AS dn, CAST(b.revenue * 100 AS HUGEINT) AS dd
      FROM m a LEFT JOIN m b ON b.m = a.m - INTERVAL 1 MONTH)
SELECT strftime(m, '%Y-%m') AS month, CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(prev AS DECIMAL(20,2)) AS prev_month_revenue,
       CAST(CASE WHEN dd <> 0 THEN sign(dn) * sign(dd) * ((20000 * abs(dn) + abs(dd)) // (2 * abs(dd))) END / 100.0 AS DECIMAL(20,2)) AS mom_growth_pct
FROM j
