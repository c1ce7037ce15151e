-- Discrete quartiles, mean and stddev of every numeric offline column.
WITH v AS (
    SELECT 'user_id' AS attribute, CAST(user_id AS DOUBLE) AS x FROM offline_profile
    UNION ALL SELECT 'age', CAST(age AS DOUBLE) FROM offline_profile
    UNION ALL SELECT 'order_num', CAST(order_num AS DOUBLE) FROM offline_profile
    UNION ALL SELECT 'avg_amount', CASE WHEN NOT CAST(avg_amount AS VARCHAR) IN ('nan', '-nan', 'NaN') THEN avg_amount END FROM offline_profile
)
SELECT attribute, quantile_disc(x, 0.25) AS q1, quantile_disc(x, 0.5) AS q2, quantile_disc(x, 0.75) AS q3,
       avg(x) AS mean, stddev_samp(x) AS stddev
FROM v GROUP BY attribute
