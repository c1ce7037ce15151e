-- NULL percentage (2 places) of every serving column.
WITH n AS (SELECT count(*) AS n,
                  count(*) FILTER (WHERE serve_id IS NULL) AS serve_id, count(*) FILTER (WHERE uid IS NULL) AS uid,
                  count(*) FILTER (WHERE gender IS NULL) AS gender, count(*) FILTER (WHERE user_age IS NULL) AS user_age,
                  count(*) FILTER (WHERE orders_cnt IS NULL) AS orders_cnt,
                  count(*) FILTER (WHERE city_name IS NULL) AS city_name,
                  count(*) FILTER (WHERE device_type IS NULL) AS device_type,
                  count(*) FILTER (WHERE avg_amt IS NULL) AS avg_amt,
                  count(*) FILTER (WHERE served_at IS NULL) AS served_at
           FROM online_profile)
SELECT "column", CAST(round(CAST(100.0 * m / n AS DECIMAL(38, 12)), 2) AS DOUBLE) AS null_pct
FROM n, LATERAL (VALUES ('serve_id', serve_id), ('uid', uid), ('gender', gender), ('user_age', user_age),
                        ('orders_cnt', orders_cnt), ('city_name', city_name), ('device_type', device_type),
                        ('avg_amt', avg_amt), ('served_at', served_at)) AS t("column", m)
