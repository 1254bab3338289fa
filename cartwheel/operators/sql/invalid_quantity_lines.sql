-- Order lines whose quantity is missing, zero or negative.
SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price FROM order_items WHERE quantity IS NULL OR quantity <= 0
