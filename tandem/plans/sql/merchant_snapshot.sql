-- Row counts of the three snapshot tables of 2025-09-23 (UTC).
WITH o AS (SELECT * FROM shop_orders WHERE created_at >= TIMESTAMPTZ '2025-09-23 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-09-24 00:00:00+00')
SELECT 'orders' AS table_name, COUNT(*) AS row_count FROM o
UNION ALL
SELECT 'order_items', COUNT(DISTINCT id) FROM shop_order_items WHERE order_id IN (SELECT order_id FROM o)
UNION ALL
SELECT 'users', COUNT(DISTINCT id) FROM shop_users WHERE id IN (SELECT user_id FROM o)
