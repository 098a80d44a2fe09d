-- Every order with the customer record that was valid when it was placed.
SELECT o.order_id, o.user_id, o.created_at AS ordered_at, u.created_at AS record_created_at, u.email, u.city, u.state, u.country
FROM shop_orders o LEFT JOIN shop_users u ON u.id = o.user_id AND u.created_at <= o.created_at
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY u.created_at DESC NULLS LAST,
  u.email NULLS FIRST, u.city NULLS FIRST, u.state NULLS FIRST, u.country NULLS FIRST) = 1
