-- Gap-free ids for the distinct emails of the latest customer records, in seed-42 draw order.
WITH ranked AS (
  SELECT id, email, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, email ASC NULLS FIRST) AS rn
  FROM shop_users
), emails AS (SELECT DISTINCT email FROM ranked WHERE rn = 1 AND email IS NOT NULL)
SELECT email, row_number() OVER (ORDER BY ('0x' || substr(sha256('42:id:' || email), 1, 8))::BIGINT, email) AS dense_id
FROM emails
