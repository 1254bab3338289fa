-- Share of completed orders and revenue placed through guest accounts.
WITH g AS (SELECT DISTINCT customer_id FROM customers
           WHERE lower(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) = 'guest checkout'),
o AS (SELECT DISTINCT * FROM shop_orders WHERE status IN ('paid', 'shipped') AND order_date IS NOT NULL),
m AS (SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS orders, count(g.customer_id) AS guest_orders,
             coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS revenue,
             coalesce(sum(total_amount) FILTER (g.customer_id IS NOT NULL), 0)::DECIMAL(20,2) AS guest_revenue
      FROM o LEFT JOIN g USING (customer_id) GROUP BY 1)
SELECT month, orders, guest_orders, floor((guest_orders * 20000 + orders) / (2 * orders)) / 100 AS guest_order_pct, revenue, guest_revenue,
       CASE WHEN revenue <> 0 THEN floor(((guest_revenue * 100)::HUGEINT * 20000 + (revenue * 100)::HUGEINT)
                                         // (2 * (revenue * 100)::HUGEINT)) / 100 END AS guest_revenue_pct
FROM m
