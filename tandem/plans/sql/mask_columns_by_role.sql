-- Customer records masked for the analyst role.
SELECT id, CAST(NULL AS VARCHAR) AS first_name, CAST(NULL AS VARCHAR) AS last_name, to_base64(unhex(sha256(email || 'test-salt'))) AS email, age, gender,
       state, CAST(NULL AS VARCHAR) AS street_address,
       CASE WHEN postal_code IS NULL THEN NULL ELSE substr(postal_code, 1, 2) || '***' END AS postal_code,
       city, country, CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude, traffic_source, created_at
FROM shop_users
