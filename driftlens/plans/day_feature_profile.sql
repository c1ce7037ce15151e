-- Long profile of each monitored feature on 2024-03-07.
WITH vals AS (
    SELECT year || '-' || month || '-' || day AS dt, s.feature, s.sentinel, s.monitored,
           CASE WHEN regexp_full_match(string_split(string_split(param['predict_value_feature'], ',')[s.slot + 1], ':')[2],
                                       '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                THEN TRY_CAST(string_split(string_split(param['predict_value_feature'], ',')[s.slot + 1], ':')[2] AS DOUBLE)
           END AS v
    FROM model_log CROSS JOIN feature_slots s
    WHERE year = '2024' AND month = '03' AND day = '07'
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
),
w AS (SELECT f.feature, p.mean, p.stddev, p.p25, p.p50, p.p75
      FROM feature_slots f LEFT JOIN prof p ON p.feature = f.feature WHERE f.monitored)
SELECT w.feature, s.statistic, s.value
FROM w, LATERAL (VALUES ('mean', w.mean), ('stddev', w.stddev), ('p25', w.p25), ('p50', w.p50),
                        ('p75', w.p75)) AS s(statistic, value)
