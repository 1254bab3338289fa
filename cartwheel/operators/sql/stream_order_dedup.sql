-- Each order once, with its row as stored.
SELECT DISTINCT * FROM shop_orders
