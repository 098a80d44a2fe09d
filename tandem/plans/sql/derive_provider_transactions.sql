-- Derived wallet payments: one per sampled order with an email, linked to its derived account.
WITH live AS (
  SELECT order_id, user_id, status, created_at FROM shop_orders
  WHERE created_at >= TIMESTAMPTZ '2025-09-23 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-09-24 00:00:00+00' AND status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')
), items AS (
  SELECT DISTINCT ON (id) id, order_id, sale_price FROM shop_order_items
  WHERE order_id IN (SELECT order_id FROM live)
), totals AS (
  SELECT order_id, CAST(SUM(CAST(sale_price AS DECIMAL(18, 2))) AS DOUBLE) AS total_price
  FROM items GROUP BY order_id
), ranked AS (
  SELECT id, email, city,
         row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST,
                            email ASC NULLS FIRST, city ASC NULLS FIRST) AS rn
  FROM shop_users WHERE id IN (SELECT user_id FROM live)
), base AS (
  SELECT l.order_id, l.user_id, r.email, r.city, l.status, t.total_price, l.created_at
  FROM live l JOIN totals t ON t.order_id = l.order_id
  JOIN ranked r ON r.id = l.user_id AND r.rn = 1
), drawn AS (
  SELECT *, row_number() OVER (ORDER BY ('0x' || substr(sha256('42:sample:' || CAST(order_id AS VARCHAR)), 1, 8))::BIGINT,
                               order_id) AS k,
         COUNT(*) OVER () AS n
  FROM base
), sample AS (SELECT * FROM drawn WHERE k <= floor(n * 0.5)), per_email AS (
  SELECT email FROM sample WHERE email IS NOT NULL GROUP BY email
), accounts AS (
  SELECT row_number() OVER (ORDER BY ('0x' || substr(sha256('42:id:' || email), 1, 8))::BIGINT, email) AS provider_user_id,
         email FROM per_email
), h AS (
  SELECT s.*, a.provider_user_id, sha256('42:txn:' || CAST(s.order_id AS VARCHAR)) AS d
  FROM sample s JOIN accounts a ON a.email = s.email
)
SELECT substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-4' || substr(d, 14, 3) || '-'
       || substr('89ab', CAST(('0x' || substr(d, 17, 1))::INTEGER % 4 + 1 AS INTEGER), 1) || substr(d, 18, 3) || '-'
       || substr(d, 21, 12) AS transaction_id,
       order_id, provider_user_id, total_price AS transaction_amount, created_at AS transaction_timestamp, status
FROM h
