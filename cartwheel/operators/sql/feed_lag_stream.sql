-- Feed delivery per arrival hour.
WITH r AS (SELECT *, date_trunc('hour', received_at) AS hour, epoch_us(received_at) - epoch_us(updated_at) AS lag FROM order_updates),
f AS (SELECT update_id, arg_min(hour, received_at) AS hour, arg_min(lag, received_at) AS lag FROM r GROUP BY update_id),
a AS (SELECT hour, COUNT(*) AS deliveries, MAX(floor(lag / 1000000)) AS max_lag_seconds FROM r GROUP BY hour),
b AS (SELECT hour, COUNT(*) AS first_deliveries, COUNT(*) FILTER (WHERE lag > 3600000000) AS late FROM f GROUP BY hour)
SELECT a.hour AS arrival_hour, deliveries, coalesce(first_deliveries, 0) AS first_deliveries, coalesce(late, 0) AS late,
       CAST(max_lag_seconds AS BIGINT) AS max_lag_seconds
FROM a LEFT JOIN b USING (hour)
