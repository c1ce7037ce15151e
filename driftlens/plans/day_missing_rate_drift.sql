-- Sentinel missing rate of each monitored feature on 2024-03-07 and 2024-03-08.
WITH vals AS (
    SELECT year || '-' || month || '-' || day AS dt, s.feature, s.sentinel, s.monitored,
           CASE WHEN regexp_full_match(string_split(string_split(param['predict_value_feature'], ',')[s.slot + 1], ':')[2],
                                       '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                THEN TRY_CAST(string_split(string_split(param['predict_value_feature'], ',')[s.slot + 1], ':')[2] AS DOUBLE)
           END AS v
    FROM model_log CROSS JOIN feature_slots s
    WHERE year = '2024' AND month = '03' AND day IN ('07', '08')
),
prof AS (
    SELECT dt, feature, count(*) AS n,
           round(100.0 * count(*) FILTER (WHERE v = sentinel) / count(*), 6) AS miss,
           avg(v) FILTER (WHERE v <> sentinel) AS mean,
           round(stddev_samp(v) FILTER (WHERE v <> sentinel), 6) AS stddev,
           quantile_cont(v, 0.25) FILTER (WHERE v <> sentinel) AS p25,
           quantile_cont(v, 0.5) FILTER (WHERE v <> sentinel) AS p50,
           quantile_cont(v, 0.75) FILTER (WHERE v <> sentinel) AS p75
    FROM vals WHERE monitored GROUP BY dt, feature
)
SELECT f.feature, b.miss AS base_pct, c.miss AS cur_pct,
       CASE WHEN b.miss <> 0 THEN (c.miss - b.miss) * 100.0 / b.miss END AS change_pct
FROM feature_slots f
LEFT JOIN prof b ON b.feature = f.feature AND b.dt = '2024-03-07'
LEFT JOIN prof c ON c.feature = f.feature AND c.dt = '2024-03-08'
WHERE f.monitored
