-- Hashed emails of customers both parties hold.
WITH ranked AS (
  SELECT id, email, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, email ASC NULLS FIRST) AS rn
  FROM shop_users
), latest AS (SELECT id, email FROM ranked WHERE rn = 1)
SELECT DISTINCT to_base64(unhex(sha256(l.email || 'test-salt'))) AS hashed_email FROM latest l WHERE l.email IN (SELECT email FROM wallet_users)
