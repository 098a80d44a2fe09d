-- Customer ids with several records: rows, distinct versions, newest time and ties on it.
WITH v AS (
  SELECT id, created_at, copies FROM (
    SELECT id, first_name, last_name, email, age, gender, state, street_address, postal_code, city, country,
           latitude, longitude, traffic_source, created_at, COUNT(*) AS copies
    FROM shop_users GROUP BY ALL)
), agg AS (
  SELECT id, SUM(copies) AS record_count, COUNT(*) AS version_count, MAX(created_at) AS newest_created_at
  FROM v GROUP BY id
)
SELECT a.id, CAST(a.record_count AS BIGINT) AS record_count, a.version_count, a.newest_created_at,
       (SELECT COUNT(*) FROM v WHERE v.id = a.id AND v.created_at = a.newest_created_at) >= 2 AS tied_newest
FROM agg a WHERE a.record_count > 1
