-- Orders in each status at the end of each day, from the periods of each order's status.
WITH h(order_id, status, valid_from, valid_to) AS (
WITH f AS (SELECT update_id, arg_min(order_id, received_at) AS order_id, lower(trim(arg_min(status, received_at))) AS status,
                  arg_min(updated_at, received_at) AS moment FROM order_updates WHERE status IS NOT NULL GROUP BY update_id),
m AS (SELECT order_id, moment, arg_max(status, update_id) AS status FROM f GROUP BY order_id, moment),
o AS (SELECT DISTINCT order_id, order_date, status FROM shop_orders),
e AS (SELECT m.order_id, m.status, m.moment FROM m JOIN o USING (order_id)
      UNION ALL
      SELECT order_id, lower(trim(status)), order_date FROM o WHERE status IS NOT NULL AND order_date IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM m WHERE m.order_id = o.order_id AND m.moment <= o.order_date)),
n AS (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY moment) AS prev FROM e)
SELECT order_id, status, moment AS valid_from, lead(moment) OVER (PARTITION BY order_id ORDER BY moment) AS valid_to
FROM n WHERE prev IS NULL OR prev <> status
),
d AS (SELECT unnest(generate_series(DATE '2024-10-01', DATE '2026-09-30', INTERVAL 1 DAY))::DATE AS day),
t AS (SELECT DISTINCT order_id, total_amount FROM shop_orders)
SELECT day, status, count(*), coalesce(sum(total_amount), 0)
FROM d JOIN h ON valid_from < day + INTERVAL 1 DAY AND (valid_to IS NULL OR valid_to >= day + INTERVAL 1 DAY) JOIN t USING (order_id)
GROUP BY day, status
