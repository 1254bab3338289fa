-- Per signup month: members, members with two or more completed orders, and their share.
WITH m AS (SELECT DISTINCT customer_id, strftime(signup_date, '%Y-%m') AS cohort_month FROM customers),
c AS (SELECT customer_id, COUNT(DISTINCT order_id) AS n FROM shop_orders WHERE status IN ('paid', 'shipped') GROUP BY customer_id),
g AS (SELECT cohort_month, COUNT(*) AS total_customers, COUNT(*) FILTER (WHERE coalesce(n, 0) >= 2) AS repeat_customers
      FROM m LEFT JOIN c USING (customer_id) GROUP BY cohort_month)
SELECT cohort_month, total_customers, repeat_customers,
       CAST(((20000 * repeat_customers + total_customers) // (2 * total_customers)) / 100.0 AS DECIMAL(10,2)) AS repeat_rate_pct
FROM g ORDER BY cohort_month DESC NULLS LAST
