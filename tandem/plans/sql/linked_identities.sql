-- Customers and accounts connected through shared emails or payments.
WITH RECURSIVE holder AS (
  SELECT 'merchant' AS party, id AS member_id, email FROM shop_users
  UNION SELECT 'wallet', provider_user_id, email FROM wallet_users
), member AS (SELECT DISTINCT party, member_id FROM holder),
paid AS (
  SELECT DISTINCT o.user_id, t.provider_user_id FROM shop_orders o JOIN wallet_transactions t USING (order_id)
  WHERE o.user_id IN (SELECT id FROM shop_users) AND t.provider_user_id IN (SELECT provider_user_id FROM wallet_users)
), link AS (
  SELECT x.party AS p1, x.member_id AS m1, y.party AS p2, y.member_id AS m2 FROM holder x JOIN holder y USING (email)
  UNION SELECT 'merchant', user_id, 'wallet', provider_user_id FROM paid
  UNION SELECT 'wallet', provider_user_id, 'merchant', user_id FROM paid
), reach AS (
  SELECT party AS p1, member_id AS m1, party AS p2, member_id AS m2 FROM member
  UNION SELECT r.p1, r.m1, l.p2, l.m2 FROM reach r JOIN link l ON l.p1 = r.p2 AND l.m1 = r.m2
)
SELECT p1 AS party, m1 AS member_id, COUNT(*) FILTER (p2 = 'merchant') AS customers, COUNT(*) FILTER (p2 = 'wallet') AS accounts,
  MIN(m2) FILTER (p2 = 'merchant') AS lowest_customer_id, MIN(m2) FILTER (p2 = 'wallet') AS lowest_account_id
FROM reach GROUP BY ALL
