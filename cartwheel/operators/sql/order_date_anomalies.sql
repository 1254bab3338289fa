-- Orders by month of arrival, with implausible dates counted.
WITH a AS (SELECT order_id, min(received_at) AS arrived FROM order_arrivals GROUP BY order_id),
o AS (SELECT DISTINCT order_id, order_date FROM shop_orders)
SELECT strftime(arrived, '%Y-%m') AS month, count(*) AS orders,
       count(*) FILTER (order_date < TIMESTAMP '2024-10-01') AS before_opening,
       count(*) FILTER (order_date > TIMESTAMP '2026-10-01') AS after_report_date,
       count(*) FILTER (order_date > arrived) AS after_arrival,
       count(*) FILTER (order_date >= TIMESTAMP '2024-10-01' AND strftime(order_date, '%Y-%m') < strftime(arrived, '%Y-%m')) AS late
FROM o LEFT JOIN a USING (order_id) GROUP BY 1
