-- Customer records without the columns whose tags are not granted (computed from the tag list).
SELECT id, age, gender, state, city, country, traffic_source, created_at FROM shop_users
