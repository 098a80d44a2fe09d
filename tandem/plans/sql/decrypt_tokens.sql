-- Decryption returns the stored emails exactly.
SELECT provider_user_id, email FROM wallet_users
