-- The order table after the whole feed is merged in (same as a one-shot upsert).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
c AS (SELECT update_id, arg_min(order_id, received_at) AS order_id, lower(trim(arg_min(status, received_at))) AS status,
             arg_min(updated_at, received_at) AS updated_at FROM order_updates WHERE status IS NOT NULL GROUP BY update_id),
l AS (SELECT order_id, arg_max(status, (updated_at, update_id)) AS status, MAX(updated_at) AS status_updated_at, COUNT(*) AS update_count
      FROM c GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_date, coalesce(l.status, o.status) AS status, o.total_amount, o.shipping_country,
       l.status_updated_at, coalesce(l.update_count, 0) AS update_count
FROM o LEFT JOIN l USING (order_id)
