-- Count, mean, stddev, min and max of the serving numeric columns.
SELECT 'user_age' AS "column", count(user_age) AS count, avg(user_age) AS mean, stddev_samp(user_age) AS stddev,
       CAST(min(user_age) AS DOUBLE) AS min, CAST(max(user_age) AS DOUBLE) AS max FROM online_profile
UNION ALL
SELECT 'orders_cnt', count(orders_cnt), avg(orders_cnt), stddev_samp(orders_cnt),
       CAST(min(orders_cnt) AS DOUBLE), CAST(max(orders_cnt) AS DOUBLE) FROM online_profile
UNION ALL
SELECT 'avg_amt', count(avg_amt), avg(avg_amt), stddev_samp(avg_amt), min(avg_amt), max(avg_amt) FROM online_profile
