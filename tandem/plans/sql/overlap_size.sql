-- Customers both parties hold, released only from 110 on.
WITH ranked AS (
  SELECT id, email, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, email ASC NULLS FIRST) AS rn
  FROM shop_users
), latest AS (SELECT id, email FROM ranked WHERE rn = 1)
SELECT COUNT(DISTINCT l.email) AS overlap_customers FROM latest l
WHERE l.email IN (SELECT email FROM wallet_users)
HAVING COUNT(DISTINCT l.email) >= 110
