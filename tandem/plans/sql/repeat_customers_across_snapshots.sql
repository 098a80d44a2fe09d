-- Customers with orders on both the training and the inference day.
SELECT user_id, COUNT(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-09-23 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-09-24 00:00:00+00') AS training_orders, COUNT(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-09-24 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-09-25 00:00:00+00') AS inference_orders
FROM shop_orders WHERE (created_at >= TIMESTAMPTZ '2025-09-23 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-09-24 00:00:00+00') OR (created_at >= TIMESTAMPTZ '2025-09-24 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-09-25 00:00:00+00')
GROUP BY user_id
HAVING COUNT(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-09-23 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-09-24 00:00:00+00') > 0 AND COUNT(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-09-24 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-09-25 00:00:00+00') > 0
