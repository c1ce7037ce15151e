-- Missing (NULL or NaN) percentage of each rule field pair on both sides.
WITH b AS (
    SELECT round(100.0 * count(*) FILTER (WHERE sex IS NULL) / count(*), 2) AS sex,
           round(100.0 * count(*) FILTER (WHERE age IS NULL) / count(*), 2) AS age,
           round(100.0 * count(*) FILTER (WHERE order_num IS NULL) / count(*), 2) AS order_num,
           round(100.0 * count(*) FILTER (WHERE city IS NULL) / count(*), 2) AS city,
           round(100.0 * count(*) FILTER (WHERE device IS NULL) / count(*), 2) AS device,
           round(100.0 * count(*) FILTER (WHERE avg_amount IS NULL OR CAST(avg_amount AS VARCHAR) IN ('nan', '-nan', 'NaN')) / count(*), 2) AS avg_amount
    FROM offline_profile
),
c AS (
    SELECT round(100.0 * count(*) FILTER (WHERE gender IS NULL) / count(*), 2) AS gender,
           round(100.0 * count(*) FILTER (WHERE user_age IS NULL) / count(*), 2) AS user_age,
           round(100.0 * count(*) FILTER (WHERE orders_cnt IS NULL) / count(*), 2) AS orders_cnt,
           round(100.0 * count(*) FILTER (WHERE city_name IS NULL) / count(*), 2) AS city_name,
           round(100.0 * count(*) FILTER (WHERE device_type IS NULL) / count(*), 2) AS device_type,
           round(100.0 * count(*) FILTER (WHERE avg_amt IS NULL OR CAST(avg_amt AS VARCHAR) IN ('nan', '-nan', 'NaN')) / count(*), 2) AS avg_amt
    FROM online_profile
),
p AS (
    SELECT * FROM (VALUES ('sex', 'gender', (SELECT sex FROM b), (SELECT gender FROM c)),
                          ('age', 'user_age', (SELECT age FROM b), (SELECT user_age FROM c)),
                          ('order_num', 'orders_cnt', (SELECT order_num FROM b), (SELECT orders_cnt FROM c)),
                          ('city', 'city_name', (SELECT city FROM b), (SELECT city_name FROM c)),
                          ('device', 'device_type', (SELECT device FROM b), (SELECT device_type FROM c)),
                          ('avg_amount', 'avg_amt', (SELECT avg_amount FROM b), (SELECT avg_amt FROM c)))
           AS t(base_field, cur_field, base_null_pct, cur_null_pct)
)
SELECT base_field, cur_field, CAST(base_null_pct AS DOUBLE) AS base_null_pct,
       CAST(cur_null_pct AS DOUBLE) AS cur_null_pct,
       abs(CAST(base_null_pct AS DOUBLE) - CAST(cur_null_pct AS DOUBLE)) AS gap
FROM p
