-- Per signup month: members, buyers and days from signup to first completed order.
WITH m AS (SELECT DISTINCT customer_id, signup_date FROM customers WHERE signup_date IS NOT NULL),
f AS (SELECT customer_id, MIN(order_date) AS first_at FROM shop_orders
      WHERE status IN ('paid', 'shipped') AND order_date IS NOT NULL GROUP BY customer_id),
j AS (SELECT m.*, f.first_at, (epoch_us(f.first_at) - epoch_us(m.signup_date)) / 86400000000.0 AS days FROM m LEFT JOIN f USING (customer_id))
SELECT strftime(signup_date, '%Y-%m') AS cohort_month, COUNT(*) AS customers, COUNT(first_at) AS buyers,
       AVG(days) AS avg_days_to_first, COUNT(*) FILTER (WHERE days BETWEEN 0 AND 30) AS within_30_days
FROM j GROUP BY 1
