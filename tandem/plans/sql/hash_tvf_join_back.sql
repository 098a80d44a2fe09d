-- Each customer row joined to the hash function's output on byte-equal email.
SELECT u.*, h.hashed_email FROM shop_users u
JOIN (SELECT email, to_base64(unhex(sha256(email || 'test-salt'))) AS hashed_email FROM shop_users) h ON u.email = h.email
