-- Hours from first payment to first shipment per order, by payment month.
WITH c AS (SELECT update_id, arg_min(order_id, received_at) AS order_id, lower(trim(arg_min(status, received_at))) AS status,
                  arg_min(updated_at, received_at) AS updated_at FROM order_updates WHERE status IS NOT NULL GROUP BY update_id),
p AS (SELECT order_id, MIN(updated_at) FILTER (WHERE status = 'paid') AS paid_at, MIN(updated_at) FILTER (WHERE status = 'shipped') AS shipped_at
      FROM c GROUP BY order_id),
d AS (SELECT *, (epoch_us(shipped_at) - epoch_us(paid_at)) / 3600000000.0 AS hours FROM p WHERE paid_at IS NOT NULL AND shipped_at >= paid_at)
SELECT strftime(paid_at, '%Y-%m') AS month, COUNT(*) AS orders, AVG(hours) AS avg_hours, MAX(hours) AS max_hours FROM d GROUP BY 1
