-- Average payment and customers per wallet tier, tiers under 110 units dropped.
WITH ranked AS (
  SELECT id, email, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, email ASC NULLS FIRST) AS rn
  FROM shop_users WHERE id IN (SELECT user_id FROM shop_orders WHERE created_at >= TIMESTAMPTZ '2025-09-23 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-09-24 00:00:00+00')
), u AS (SELECT *, to_base64(unhex(sha256(email || 'test-salt'))) AS hashed_email FROM ranked WHERE rn = 1),
p AS (SELECT * EXCLUDE (hashed_email), to_base64(unhex(sha256(email || 'test-salt'))) AS hashed_email FROM wallet_users),
o AS (SELECT order_id, user_id, created_at FROM shop_orders WHERE created_at >= TIMESTAMPTZ '2025-09-23 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-09-24 00:00:00+00'),
t AS (SELECT DISTINCT ON (transaction_id) * FROM wallet_transactions),
j AS (
  SELECT p.account_tier, u.id, u.hashed_email, t.transaction_amount
  FROM u JOIN p ON u.hashed_email = p.hashed_email
  JOIN o ON o.user_id = u.id
  JOIN t ON t.order_id = o.order_id
)
SELECT account_tier,
       CAST(SUM(CAST(transaction_amount AS DECIMAL(38, 10))) AS DOUBLE) / COUNT(transaction_amount) AS average_order_value,
       COUNT(DISTINCT id) AS number_of_customers
FROM j GROUP BY ALL
HAVING COUNT(DISTINCT hashed_email) >= 110
ORDER BY average_order_value DESC NULLS LAST
