-- Recency, frequency and monetary scores 1-5 per buyer (as_of 2026-10-01).
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date, total_amount FROM shop_orders
           WHERE status IN ('paid', 'shipped') AND customer_id IS NOT NULL AND order_date <= TIMESTAMP '2026-10-01'),
p AS (SELECT customer_id, CAST(date_diff('day', CAST(MAX(order_date) AS DATE), DATE '2026-10-01') AS INTEGER) AS recency_days,
             COUNT(*) AS frequency, CAST(coalesce(SUM(total_amount), 0) AS DECIMAL(20,2)) AS monetary FROM o GROUP BY customer_id),
r AS (SELECT *, row_number() OVER (ORDER BY recency_days DESC, customer_id) AS pr,
             row_number() OVER (ORDER BY frequency, customer_id) AS pf,
             row_number() OVER (ORDER BY monetary, customer_id) AS pm, COUNT(*) OVER () AS n FROM p)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + (5 * (pr - 1)) // n AS INTEGER) AS r_score, CAST(1 + (5 * (pf - 1)) // n AS INTEGER) AS f_score,
       CAST(1 + (5 * (pm - 1)) // n AS INTEGER) AS m_score
FROM r
