-- Standardised customers: one row per id without conflicting rows.
WITH d AS (SELECT DISTINCT * FROM customers),
k AS (SELECT customer_id FROM d GROUP BY customer_id HAVING COUNT(*) = 1)
SELECT customer_id,
       regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS name,
       lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, signup_date,
       regexp_replace(country, '^\s+|\s+$', '', 'g') AS country,
       CASE WHEN is_premium IS NULL THEN NULL ELSE is_premium = 'True' END AS is_premium
FROM d JOIN k USING (customer_id)
