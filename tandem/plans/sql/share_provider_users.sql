-- The wallet accounts listing as its owner sees it.
SELECT provider_user_id, date_of_birth, city, account_tier, is_verified_user, to_base64(unhex(sha256(email || 'test-salt'))) AS hashed_email
FROM wallet_users
