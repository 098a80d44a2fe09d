-- Customer records without the email column, the one the scan finds sensitive.
SELECT * EXCLUDE (email) FROM shop_users
