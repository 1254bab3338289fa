-- Status steps per order in the change feed.
WITH c AS (SELECT update_id, arg_min(order_id, received_at) AS order_id, lower(trim(arg_min(status, received_at))) AS status,
                  arg_min(updated_at, received_at) AS updated_at FROM order_updates WHERE status IS NOT NULL GROUP BY update_id),
t AS (SELECT order_id, lag(status) OVER (PARTITION BY order_id ORDER BY updated_at, update_id) AS from_status, status AS to_status FROM c)
SELECT from_status, to_status, COUNT(*) AS transitions, COUNT(DISTINCT order_id) AS orders FROM t GROUP BY 1, 2
