-- Every wallet account re-hashed under the salt.
SELECT provider_user_id, to_base64(unhex(sha256(email || 'test-salt'))) AS hashed_email FROM wallet_users
