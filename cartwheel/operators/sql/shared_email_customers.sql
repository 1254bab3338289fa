-- Normalised email addresses held by two or more customer ids.
WITH e AS (SELECT DISTINCT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM customers),
g AS (SELECT email, COUNT(*) AS customer_count, list_sort(list(customer_id)) AS customer_ids FROM e
      WHERE email IS NOT NULL AND email <> '' GROUP BY email)
SELECT * FROM g WHERE customer_count >= 2
