-- Parcels and median delivery times per carrier and warehouse.
WITH s AS (SELECT DISTINCT * FROM shipments),
p AS (SELECT order_id, min(updated_at) AS paid FROM order_updates WHERE lower(trim(status)) = 'paid' GROUP BY order_id),
o AS (SELECT DISTINCT order_id, order_date FROM shop_orders),
t AS (SELECT s.*, lower(trim(carrier)) AS c, lower(trim(warehouse)) AS w, coalesce(paid, order_date) AS paid_at
      FROM s LEFT JOIN p USING (order_id) LEFT JOIN o USING (order_id))
SELECT c, w, count(*), count(DISTINCT order_id), count(*) FILTER (delivered_at IS NULL),
       median(date_diff('microsecond', paid_at, handed_over_at) / 3.6e9) FILTER (handed_over_at >= paid_at),
       median(date_diff('microsecond', handed_over_at, delivered_at) / 3.6e9) FILTER (delivered_at >= handed_over_at)
FROM t GROUP BY c, w
