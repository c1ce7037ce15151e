-- Serving rows and share of all rows (half-even, 5 places) per city.
SELECT city_name, count(*) AS count,
       CAST(round_even(CAST(100.0 * count(*) / (SELECT count(*) FROM online_profile) AS DECIMAL(38, 12)), 5) AS DOUBLE) AS share_pct
FROM online_profile GROUP BY city_name
