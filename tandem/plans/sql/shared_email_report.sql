-- Emails held by at least two customer ids (latest records, byte-exact).
WITH ranked AS (
  SELECT id, email, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, email ASC NULLS FIRST) AS rn
  FROM shop_users
), latest AS (SELECT id, email FROM ranked WHERE rn = 1)
SELECT email, COUNT(DISTINCT id) AS customer_count FROM latest WHERE email IS NOT NULL
GROUP BY email HAVING COUNT(DISTINCT id) >= 2
