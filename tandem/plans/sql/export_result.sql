-- The exported enrichment rows.
WITH ranked AS (
  SELECT id, email, age, gender, country, traffic_source, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, email ASC NULLS FIRST) AS rn
  FROM shop_users WHERE id IN (SELECT user_id FROM shop_orders WHERE created_at >= TIMESTAMPTZ '2025-09-23 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-09-24 00:00:00+00')
), u AS (SELECT *, to_base64(unhex(sha256(email || 'test-salt'))) AS hashed_email FROM ranked WHERE rn = 1),
p AS (SELECT * EXCLUDE (hashed_email), to_base64(unhex(sha256(email || 'test-salt'))) AS hashed_email FROM wallet_users)
SELECT DISTINCT p.provider_user_id, u.age, u.gender, u.country AS merchant_customer_country, u.traffic_source
FROM p JOIN u ON p.hashed_email = u.hashed_email
