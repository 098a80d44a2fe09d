-- Snapshot customers of 2025-09-23 with email replaced by its hash.
WITH snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, email ASC NULLS FIRST, age ASC NULLS FIRST, gender ASC NULLS FIRST, state ASC NULLS FIRST, street_address ASC NULLS FIRST, postal_code ASC NULLS FIRST, city ASC NULLS FIRST, country ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, traffic_source ASC NULLS FIRST) AS rn
    FROM shop_users WHERE id IN (SELECT user_id FROM shop_orders WHERE created_at >= TIMESTAMPTZ '2025-09-23 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-09-24 00:00:00+00')
  ) WHERE rn = 1
)
SELECT id, first_name, last_name, age, gender, state, street_address, postal_code, city, country, latitude,
       longitude, traffic_source, created_at, to_base64(unhex(sha256(email || 'test-salt'))) AS hashed_email
FROM snap
