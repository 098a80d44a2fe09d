-- Newest record of every customer id; ties broken by the other columns in ascending order.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, email ASC NULLS FIRST, age ASC NULLS FIRST, gender ASC NULLS FIRST, state ASC NULLS FIRST, street_address ASC NULLS FIRST, postal_code ASC NULLS FIRST, city ASC NULLS FIRST, country ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, traffic_source ASC NULLS FIRST) AS rn FROM shop_users
) WHERE rn = 1
