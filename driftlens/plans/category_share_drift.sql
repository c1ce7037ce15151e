-- Category shares (half-even, 5 places) of sex/gender, city/city_name, device/device_type.
WITH b AS (
    SELECT 'sex' AS feature, sex AS category FROM offline_profile
    UNION ALL SELECT 'city', city FROM offline_profile
    UNION ALL SELECT 'device', device FROM offline_profile
),
c AS (
    SELECT 'sex' AS feature, gender AS category FROM online_profile
    UNION ALL SELECT 'city', city_name FROM online_profile
    UNION ALL SELECT 'device', device_type FROM online_profile
),
bn AS (SELECT feature, category, count(*) AS n FROM b GROUP BY ALL),
cn AS (SELECT feature, category, count(*) AS n FROM c GROUP BY ALL),
j AS (
    SELECT coalesce(bn.feature, cn.feature) AS feature, coalesce(bn.category, cn.category) AS category,
           round_even(CAST(100.0 * bn.n / (SELECT count(*) FROM offline_profile) AS DECIMAL(38, 12)), 5) AS base_pct,
           round_even(CAST(100.0 * cn.n / (SELECT count(*) FROM online_profile) AS DECIMAL(38, 12)), 5) AS cur_pct
    FROM bn FULL JOIN cn ON bn.feature = cn.feature AND bn.category IS NOT DISTINCT FROM cn.category
)
SELECT feature, category, CAST(base_pct AS DOUBLE) AS base_pct, CAST(cur_pct AS DOUBLE) AS cur_pct,
       abs(coalesce(CAST(base_pct AS DOUBLE), 0) - coalesce(CAST(cur_pct AS DOUBLE), 0)) AS diff_points
FROM j
