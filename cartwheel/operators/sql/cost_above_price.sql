-- Catalog products whose unit cost exceeds their list price.
SELECT DISTINCT product_id, sku, name, category, price, cost, CAST(price - cost AS DECIMAL(11,2)) AS unit_margin
FROM products WHERE cost > price
