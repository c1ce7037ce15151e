-- Offline/online statistics of the numeric rule fields and their symmetric differences.
WITH b AS (
    SELECT 'age' AS feature, CAST(age AS DOUBLE) AS v FROM offline_profile
    UNION ALL SELECT 'order_num', CAST(order_num AS DOUBLE) FROM offline_profile
    UNION ALL SELECT 'avg_amount', CASE WHEN NOT CAST(avg_amount AS VARCHAR) IN ('nan', '-nan', 'NaN') THEN avg_amount END FROM offline_profile
),
c AS (
    SELECT 'age' AS feature, CAST(user_age AS DOUBLE) AS v FROM online_profile
    UNION ALL SELECT 'order_num', CAST(orders_cnt AS DOUBLE) FROM online_profile
    UNION ALL SELECT 'avg_amount', CASE WHEN NOT CAST(avg_amt AS VARCHAR) IN ('nan', '-nan', 'NaN') THEN avg_amt END FROM online_profile
),
bp AS (SELECT feature, avg(v) AS mean, round(stddev_samp(v), 6) AS stddev, quantile_cont(v, 0.25) AS p25,
              quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75 FROM b GROUP BY feature),
cp AS (SELECT feature, avg(v) AS mean, round(stddev_samp(v), 6) AS stddev, quantile_cont(v, 0.25) AS p25,
              quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75 FROM c GROUP BY feature),
u AS (
    SELECT bp.feature, s.statistic, s.base, s.cur
    FROM bp JOIN cp ON bp.feature = cp.feature,
    LATERAL (VALUES ('mean', bp.mean, cp.mean), ('stddev', bp.stddev, cp.stddev), ('p25', bp.p25, cp.p25),
                    ('p50', bp.p50, cp.p50), ('p75', bp.p75, cp.p75)) AS s(statistic, base, cur)
)
SELECT feature, statistic, base, cur, abs((cur - base) * 2 / nullif(cur + base, 0)) * 100 AS diff_pct FROM u
