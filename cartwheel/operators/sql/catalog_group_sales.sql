-- Products, completed orders and revenue of each catalog group and all groups below it.
WITH RECURSIVE g AS (SELECT DISTINCT group_id, parent_id, name FROM catalog_groups),
up AS (SELECT group_id, group_id AS top FROM g
       UNION SELECT up.group_id, g.parent_id FROM up JOIN g ON g.group_id = up.top WHERE g.parent_id IN (SELECT group_id FROM g)),
held AS (SELECT DISTINCT up.top AS group_id, p.product_id FROM product_groups p JOIN up USING (group_id) WHERE p.product_id IS NOT NULL),
lines AS (SELECT DISTINCT i.* FROM order_items i WHERE order_id IN (SELECT order_id FROM shop_orders WHERE status IN ('paid', 'shipped'))),
sales AS (SELECT h.group_id, count(DISTINCT l.order_id) AS orders, sum(l.quantity * l.unit_price) AS revenue
          FROM held h JOIN lines l USING (product_id) GROUP BY h.group_id),
size AS (SELECT group_id, count(*) AS products FROM held GROUP BY group_id)
SELECT g.group_id, g.name, coalesce(products, 0), coalesce(orders, 0), coalesce(revenue, 0)
FROM g LEFT JOIN size USING (group_id) LEFT JOIN sales USING (group_id)
