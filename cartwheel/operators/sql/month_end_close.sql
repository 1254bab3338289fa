-- Each completed order is booked in its own month, or in the first month still open when it arrives.
WITH o AS (SELECT DISTINCT order_id, order_date, total_amount FROM shop_orders WHERE status IN ('paid', 'shipped') AND order_date IS NOT NULL),
a AS (SELECT order_id, min(received_at) AS logged FROM order_arrivals GROUP BY order_id),
m AS (SELECT order_date, total_amount, date_trunc('month', order_date) AS own,
             CASE WHEN logged > order_date THEN logged ELSE order_date END AS arrived FROM o LEFT JOIN a USING (order_id)),
b AS (SELECT *, CASE WHEN arrived < own + INTERVAL 1 MONTH + INTERVAL 5 DAY THEN own
                     WHEN arrived < date_trunc('month', arrived) + INTERVAL 5 DAY THEN date_trunc('month', arrived) - INTERVAL 1 MONTH
                     ELSE date_trunc('month', arrived) END AS booked FROM m)
SELECT strftime(booked, '%Y-%m'), count(*) FILTER (own = booked), coalesce(sum(total_amount) FILTER (own = booked), 0),
       count(*) FILTER (own < booked), coalesce(sum(total_amount) FILTER (own < booked), 0)
FROM b GROUP BY booked
