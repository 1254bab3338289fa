-- Customer ids with several distinct rows and the columns that disagree.
WITH d AS (SELECT DISTINCT * FROM customers),
g AS (SELECT customer_id, COUNT(*) AS distinct_rows,
             COUNT(DISTINCT {'v': country}) AS n_country, COUNT(DISTINCT {'v': email}) AS n_email,
             COUNT(DISTINCT {'v': is_premium}) AS n_is_premium, COUNT(DISTINCT {'v': name}) AS n_name,
             COUNT(DISTINCT {'v': signup_date}) AS n_signup_date
      FROM d GROUP BY customer_id HAVING COUNT(*) >= 2)
SELECT customer_id, distinct_rows,
       list_filter([CASE WHEN n_country > 1 THEN 'country' END, CASE WHEN n_email > 1 THEN 'email' END,
                    CASE WHEN n_is_premium > 1 THEN 'is_premium' END, CASE WHEN n_name > 1 THEN 'name' END,
                    CASE WHEN n_signup_date > 1 THEN 'signup_date' END], lambda x: x IS NOT NULL) AS differing_columns
FROM g
