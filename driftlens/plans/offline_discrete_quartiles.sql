-- Exact discrete quartiles of offline age, order_num and avg_amount (NULL and NaN ignored).
WITH v AS (
    SELECT 'age' AS "column", CAST(age AS DOUBLE) AS x FROM offline_profile
    UNION ALL SELECT 'order_num', CAST(order_num AS DOUBLE) FROM offline_profile
    UNION ALL SELECT 'avg_amount', CASE WHEN NOT CAST(avg_amount AS VARCHAR) IN ('nan', '-nan', 'NaN') THEN avg_amount END FROM offline_profile
),
q AS (
    SELECT "column", quantile_disc(x, 0.25) AS q1, quantile_disc(x, 0.5) AS q2, quantile_disc(x, 0.75) AS q3
    FROM v GROUP BY "column"
)
SELECT "column", 0.25 AS p, q1 AS value FROM q
UNION ALL SELECT "column", 0.5, q2 FROM q
UNION ALL SELECT "column", 0.75, q3 FROM q
