-- The n-th most common offline city beside the n-th most common online city.
WITH b AS (SELECT city, count(*) AS n FROM offline_profile WHERE city IS NOT NULL GROUP BY city),
c AS (SELECT city_name, count(*) AS n FROM online_profile WHERE city_name IS NOT NULL GROUP BY city_name),
br AS (SELECT row_number() OVER (ORDER BY n DESC, city) AS position, city, n FROM b),
cr AS (SELECT row_number() OVER (ORDER BY n DESC, city_name) AS position, city_name, n FROM c)
SELECT CAST(coalesce(br.position, cr.position) AS INTEGER) AS position, br.city AS base_city,
       br.n AS base_count, cr.city_name AS cur_city, cr.n AS cur_count
FROM br FULL JOIN cr ON br.position = cr.position
