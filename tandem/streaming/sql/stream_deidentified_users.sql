-- The streamed result once every record or payment has arrived equals the batch job:
SELECT to_base64(unhex(sha256(email || 'test-salt'))) AS hashed_email, age, country FROM shop_users
