-- Orders of known customers shipped to a country none of the customer's rows names (trimmed, case-insensitive).
WITH c AS (SELECT customer_id, list_sort(list(DISTINCT lower(regexp_replace(country, '^\s+|\s+$', '', 'g')))) AS customer_countries
           FROM customers WHERE country IS NOT NULL GROUP BY customer_id),
o AS (SELECT DISTINCT order_id, customer_id, shipping_country FROM shop_orders WHERE customer_id IS NOT NULL AND shipping_country IS NOT NULL)
SELECT o.order_id, o.customer_id, o.shipping_country, c.customer_countries FROM o JOIN c USING (customer_id)
WHERE NOT list_contains(c.customer_countries, lower(regexp_replace(o.shipping_country, '^\s+|\s+$', '', 'g')))
