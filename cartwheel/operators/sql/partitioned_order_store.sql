-- Rows of each stored part.
SELECT 'shop_orders' AS table_name, strftime(order_date, '%Y-%m') AS part_value, count(*) AS row_count FROM shop_orders GROUP BY 2
UNION ALL SELECT 'products', category, count(*) FROM products GROUP BY 2
