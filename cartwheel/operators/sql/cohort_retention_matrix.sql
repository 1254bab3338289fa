-- Share of each signup-month cohort buying in each later month.
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', signup_date) AS cohort FROM customers WHERE signup_date IS NOT NULL),
a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS active FROM shop_orders
      WHERE status IN ('paid', 'shipped') AND customer_id IS NOT NULL AND order_date IS NOT NULL),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM m GROUP BY cohort),
j AS (SELECT m.cohort, (year(a.active) * 12 + month(a.active)) - (year(m.cohort) * 12 + month(m.cohort)) AS months_since
      FROM m JOIN a USING (customer_id)),
g AS (SELECT cohort, months_since, COUNT(*) AS active_customers FROM j WHERE months_since >= 0 GROUP BY 1, 2)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, CAST(months_since AS INTEGER) AS months_since, active_customers, cohort_size,
       CAST(((20000 * active_customers + cohort_size) // (2 * cohort_size)) / 100.0 AS DECIMAL(10,2)) AS retention_pct
FROM g JOIN s USING (cohort)
