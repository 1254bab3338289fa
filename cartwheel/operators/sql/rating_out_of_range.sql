-- Distinct reviews with a non-null rating outside 1-5.
SELECT DISTINCT review_id, product_id, customer_id, rating FROM reviews WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5)
