-- Pairs matched on tokens are the pairs with byte-equal emails.
WITH ranked AS (
  SELECT id, email, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, email ASC NULLS FIRST) AS rn
  FROM shop_users
), latest AS (SELECT id, email FROM ranked WHERE rn = 1)
SELECT DISTINCT l.id AS user_id, w.provider_user_id FROM latest l JOIN wallet_users w ON l.email = w.email
