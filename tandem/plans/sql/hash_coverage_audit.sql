-- Coverage, distinct values, stale and missing stored hashes of wallet accounts.
SELECT COUNT(*) AS total_rows, COUNT(hashed_email) AS hashed_rows, COUNT(DISTINCT hashed_email) AS unique_hashes,
       COUNT(*) FILTER (WHERE hashed_email IS NOT NULL AND hashed_email IS DISTINCT FROM to_base64(unhex(sha256(email || 'test-salt')))) AS stale_hashes,
       COUNT(*) FILTER (WHERE hashed_email IS NULL AND email IS NOT NULL) AS missing_hashes
FROM wallet_users
