-- Hashed email plus age and country, one row per customer record.
SELECT to_base64(unhex(sha256(email || 'test-salt'))) AS hashed_email, age, country FROM shop_users
