-- Shared customers per verification flag, groups under 110 units dropped.
WITH ranked AS (
  SELECT id, email, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, email ASC NULLS FIRST) AS rn
  FROM shop_users WHERE id IN (SELECT user_id FROM shop_orders WHERE created_at >= TIMESTAMPTZ '2025-09-23 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-09-24 00:00:00+00')
), u AS (SELECT *, to_base64(unhex(sha256(email || 'test-salt'))) AS hashed_email FROM ranked WHERE rn = 1),
p AS (SELECT * EXCLUDE (hashed_email), to_base64(unhex(sha256(email || 'test-salt'))) AS hashed_email FROM wallet_users)
SELECT p.is_verified_user, COUNT(DISTINCT u.id) AS number_of_customers
FROM u JOIN p ON u.hashed_email = p.hashed_email
GROUP BY p.is_verified_user HAVING COUNT(DISTINCT u.hashed_email) >= 110
