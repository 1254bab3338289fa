-- Lines charged at a price other than the product's list price, with the discount in percent.
WITH l AS (SELECT DISTINCT order_item_id, product_id, unit_price FROM order_items WHERE unit_price IS NOT NULL),
p AS (SELECT DISTINCT product_id, price FROM products WHERE price IS NOT NULL),
j AS (SELECT l.*, p.price AS list_price, CAST((p.price - l.unit_price) * 100 AS HUGEINT) AS dn, CAST(p.price * 100 AS HUGEINT) AS dd
      FROM l JOIN p USING (product_id) WHERE l.unit_price <> p.price)
SELECT order_item_id, product_id, unit_price, list_price,
       CAST(CASE WHEN dd <> 0 THEN sign(dn) * sign(dd) * ((20000 * abs(dn) + abs(dd)) // (2 * abs(dd))) END / 100.0 AS DECIMAL(20,2)) AS discount_pct
FROM j
