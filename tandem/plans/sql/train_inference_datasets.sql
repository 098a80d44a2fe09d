-- Row counts of the ten tables: snapshot and derived provider tables of the two days.
WITH t_live AS (
  SELECT order_id, user_id, status, created_at FROM shop_orders
  WHERE created_at >= TIMESTAMPTZ '2025-09-23 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-09-24 00:00:00+00' AND status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')
), t_items AS (
  SELECT DISTINCT ON (id) id, order_id, sale_price FROM shop_order_items
  WHERE order_id IN (SELECT order_id FROM t_live)
), t_totals AS (
  SELECT order_id, CAST(SUM(CAST(sale_price AS DECIMAL(18, 2))) AS DOUBLE) AS total_price
  FROM t_items GROUP BY order_id
), t_ranked AS (
  SELECT id, email, city,
         row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST,
                            email ASC NULLS FIRST, city ASC NULLS FIRST) AS rn
  FROM shop_users WHERE id IN (SELECT user_id FROM t_live)
), t_base AS (
  SELECT l.order_id, l.user_id, r.email, r.city, l.status, t.total_price, l.created_at
  FROM t_live l JOIN t_totals t ON t.order_id = l.order_id
  JOIN t_ranked r ON r.id = l.user_id AND r.rn = 1
), t_drawn AS (
  SELECT *, row_number() OVER (ORDER BY ('0x' || substr(sha256('42:sample:' || CAST(order_id AS VARCHAR)), 1, 8))::BIGINT,
                               order_id) AS k,
         COUNT(*) OVER () AS n
  FROM t_base
), t_sample AS (SELECT * FROM t_drawn WHERE k <= floor(n * 0.5)), i_live AS (
  SELECT order_id, user_id, status, created_at FROM shop_orders
  WHERE created_at >= TIMESTAMPTZ '2025-09-24 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-09-25 00:00:00+00' AND status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')
), i_items AS (
  SELECT DISTINCT ON (id) id, order_id, sale_price FROM shop_order_items
  WHERE order_id IN (SELECT order_id FROM i_live)
), i_totals AS (
  SELECT order_id, CAST(SUM(CAST(sale_price AS DECIMAL(18, 2))) AS DOUBLE) AS total_price
  FROM i_items GROUP BY order_id
), i_ranked AS (
  SELECT id, email, city,
         row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST,
                            email ASC NULLS FIRST, city ASC NULLS FIRST) AS rn
  FROM shop_users WHERE id IN (SELECT user_id FROM i_live)
), i_base AS (
  SELECT l.order_id, l.user_id, r.email, r.city, l.status, t.total_price, l.created_at
  FROM i_live l JOIN i_totals t ON t.order_id = l.order_id
  JOIN i_ranked r ON r.id = l.user_id AND r.rn = 1
), i_drawn AS (
  SELECT *, row_number() OVER (ORDER BY ('0x' || substr(sha256('42:sample:' || CAST(order_id AS VARCHAR)), 1, 8))::BIGINT,
                               order_id) AS k,
         COUNT(*) OVER () AS n
  FROM i_base
), i_sample AS (SELECT * FROM i_drawn WHERE k <= floor(n * 0.5))
SELECT 'training' AS snapshot, 'orders' AS table_name, COUNT(*) AS row_count FROM shop_orders WHERE created_at >= TIMESTAMPTZ '2025-09-23 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-09-24 00:00:00+00'
UNION ALL SELECT 'training', 'order_items', COUNT(DISTINCT id) FROM shop_order_items
  WHERE order_id IN (SELECT order_id FROM shop_orders WHERE created_at >= TIMESTAMPTZ '2025-09-23 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-09-24 00:00:00+00')
UNION ALL SELECT 'training', 'users', COUNT(DISTINCT id) FROM shop_users
  WHERE id IN (SELECT user_id FROM shop_orders WHERE created_at >= TIMESTAMPTZ '2025-09-23 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-09-24 00:00:00+00')
UNION ALL SELECT 'training', 'provider_users', COUNT(DISTINCT email) FROM t_sample
UNION ALL SELECT 'training', 'transactions', COUNT(email) FROM t_sample
UNION ALL
SELECT 'inference' AS snapshot, 'orders' AS table_name, COUNT(*) AS row_count FROM shop_orders WHERE created_at >= TIMESTAMPTZ '2025-09-24 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-09-25 00:00:00+00'
UNION ALL SELECT 'inference', 'order_items', COUNT(DISTINCT id) FROM shop_order_items
  WHERE order_id IN (SELECT order_id FROM shop_orders WHERE created_at >= TIMESTAMPTZ '2025-09-24 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-09-25 00:00:00+00')
UNION ALL SELECT 'inference', 'users', COUNT(DISTINCT id) FROM shop_users
  WHERE id IN (SELECT user_id FROM shop_orders WHERE created_at >= TIMESTAMPTZ '2025-09-24 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-09-25 00:00:00+00')
UNION ALL SELECT 'inference', 'provider_users', COUNT(DISTINCT email) FROM i_sample
UNION ALL SELECT 'inference', 'transactions', COUNT(email) FROM i_sample
