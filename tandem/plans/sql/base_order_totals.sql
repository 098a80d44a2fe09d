-- Live orders of 2025-09-23 (UTC) with customer email and city and the exact order total.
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
)
SELECT l.order_id, l.user_id, r.email, r.city, l.status, t.total_price, l.created_at
FROM live l JOIN totals t ON t.order_id = l.order_id
JOIN ranked r ON r.id = l.user_id AND r.rn = 1
