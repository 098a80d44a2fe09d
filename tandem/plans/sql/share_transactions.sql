-- The payments listing: the table unchanged.
SELECT * FROM wallet_transactions
