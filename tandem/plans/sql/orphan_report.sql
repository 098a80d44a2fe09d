-- Five link checks between merchant and wallet tables.
SELECT 'items_without_order' AS check_name, COUNT(DISTINCT id) AS violations FROM shop_order_items i
  WHERE i.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'orders_without_items', COUNT(*) FROM shop_orders o
  WHERE NOT EXISTS (SELECT 1 FROM shop_order_items i WHERE i.order_id = o.order_id)
UNION ALL SELECT 'orders_without_customer', COUNT(*) FROM shop_orders o
  WHERE o.user_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.id = o.user_id)
UNION ALL SELECT 'payments_without_account', COUNT(DISTINCT transaction_id) FROM wallet_transactions t
  WHERE t.provider_user_id IS NULL
     OR NOT EXISTS (SELECT 1 FROM wallet_users w WHERE w.provider_user_id = t.provider_user_id)
UNION ALL SELECT 'payments_for_other_orders', COUNT(DISTINCT transaction_id) FROM wallet_transactions t
  WHERE t.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = t.order_id)
