-- Payments per order of 2025-09-23 against the order total from its items.
WITH o AS (
  SELECT order_id FROM shop_orders
  WHERE created_at >= TIMESTAMPTZ '2025-09-23 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-09-24 00:00:00+00'
), items AS (
  SELECT DISTINCT ON (id) id, order_id, sale_price FROM shop_order_items WHERE order_id IN (SELECT order_id FROM o)
), totals AS (
  SELECT order_id, SUM(CAST(sale_price AS DECIMAL(18, 2))) AS order_total FROM items GROUP BY order_id
), t AS (SELECT DISTINCT ON (transaction_id) * FROM wallet_transactions),
paid AS (
  SELECT order_id, SUM(CAST(transaction_amount AS DECIMAL(38, 10))) AS paid, COUNT(transaction_id) AS payments
  FROM t GROUP BY order_id
)
SELECT x.order_id, CAST(x.order_total AS DOUBLE) AS order_total, CAST(p.paid AS DOUBLE) AS paid_amount,
       COALESCE(p.payments, 0) AS payments,
       CASE WHEN p.payments IS NULL THEN 'unpaid'
            WHEN p.paid IS NULL OR x.order_total IS NULL THEN 'partial'
            WHEN p.paid < x.order_total THEN 'partial'
            WHEN p.paid = x.order_total THEN 'exact'
            ELSE 'over' END AS reconciliation
FROM totals x LEFT JOIN paid p ON p.order_id = x.order_id
