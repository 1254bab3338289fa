-- Feed changes whose first arrival came more than an hour after they happened.
WITH c AS (SELECT update_id, arg_min(order_id, received_at) AS order_id, arg_min(updated_at, received_at) AS updated_at,
                  MIN(received_at) AS received_at FROM order_updates GROUP BY update_id),
l AS (SELECT *, epoch_us(received_at) - epoch_us(updated_at) AS lag FROM c)
SELECT update_id, order_id, updated_at, received_at, CAST(floor(lag / 1000000) AS BIGINT) AS lag_seconds FROM l WHERE lag > 3600000000
