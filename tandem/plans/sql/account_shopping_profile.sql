-- Live orders, distinct products, spend and last order of each wallet account that is a merchant customer.
WITH customers AS (
  SELECT DISTINCT ON (id) id, email FROM shop_users ORDER BY id, created_at DESC, email ASC NULLS FIRST
), lines AS (
  SELECT DISTINCT ON (id) id, order_id, product_id, sale_price FROM shop_order_items
), live AS (
  SELECT o.order_id, c.email, o.created_at FROM shop_orders o JOIN customers c ON c.id = o.user_id
  WHERE o.status NOT IN ('Cancelled', 'Returned') AND o.order_id IN (SELECT order_id FROM lines)
), orders AS (
  SELECT email, COUNT(*) AS n, MAX(created_at) AS last_order_at FROM live GROUP BY email
), bought AS (
  SELECT email, COUNT(DISTINCT product_id) AS n, CAST(SUM(CAST(sale_price AS DECIMAL(18, 2))) AS DOUBLE) AS spend
  FROM live JOIN lines USING (order_id) GROUP BY email
)
SELECT p.provider_user_id, COALESCE(o.n, 0) AS order_count, COALESCE(b.n, 0) AS product_count,
       b.spend AS total_spend, o.last_order_at
FROM wallet_users p LEFT JOIN orders o ON o.email = p.email LEFT JOIN bought b ON b.email = p.email
WHERE p.email IN (SELECT email FROM customers WHERE email IS NOT NULL)
