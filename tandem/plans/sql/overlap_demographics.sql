-- Age band and gender of shared customers, groups under 110 units dropped.
WITH ranked AS (
  SELECT id, email, age, gender, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, email ASC NULLS FIRST) AS rn
  FROM shop_users WHERE id IN (SELECT user_id FROM shop_orders WHERE created_at >= TIMESTAMPTZ '2025-09-23 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-09-24 00:00:00+00')
), u AS (SELECT *, to_base64(unhex(sha256(email || 'test-salt'))) AS hashed_email FROM ranked WHERE rn = 1),
p AS (SELECT * EXCLUDE (hashed_email), to_base64(unhex(sha256(email || 'test-salt'))) AS hashed_email FROM wallet_users)
SELECT CASE WHEN u.age IS NULL THEN NULL WHEN u.age < 18 THEN '<18' WHEN u.age < 30 THEN '18-29'
            WHEN u.age < 40 THEN '30-39' WHEN u.age < 50 THEN '40-49' WHEN u.age < 60 THEN '50-59'
            ELSE '60+' END AS age_band,
       u.gender, COUNT(DISTINCT p.provider_user_id) AS number_of_customers
FROM u JOIN p ON u.hashed_email = p.hashed_email
GROUP BY ALL HAVING COUNT(DISTINCT u.hashed_email) >= 110
