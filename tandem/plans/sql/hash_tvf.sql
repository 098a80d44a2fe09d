-- The partner hash function over the customer table: one row per input row.
SELECT email, to_base64(unhex(sha256(email || 'test-salt'))) AS hashed_email FROM shop_users
