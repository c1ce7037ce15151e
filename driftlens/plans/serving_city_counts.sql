-- Serving rows per city, NULL as its own group.
SELECT city_name, count(*) AS count FROM online_profile GROUP BY city_name
