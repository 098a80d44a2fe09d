-- Customer records of the countries granted to emea_marketing.
SELECT * FROM shop_users WHERE country IN (SELECT country FROM reader_grants WHERE reader = 'emea_marketing')
