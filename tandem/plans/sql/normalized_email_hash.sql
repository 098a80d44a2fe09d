-- Hash of the trimmed, lower-cased email.
SELECT id, email, to_base64(unhex(sha256(lower(trim(email, ' ' || chr(9) || chr(13) || chr(10))) || 'test-salt'))) AS hashed_email FROM shop_users
