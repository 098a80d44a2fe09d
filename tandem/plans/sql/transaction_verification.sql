-- Orders of 2025-09-23 with at least one wallet payment.
SELECT DISTINCT o.order_id FROM shop_orders o
WHERE o.created_at >= TIMESTAMPTZ '2025-09-23 00:00:00+00' AND o.created_at < TIMESTAMPTZ '2025-09-24 00:00:00+00'
  AND o.order_id IN (SELECT order_id FROM wallet_transactions)
