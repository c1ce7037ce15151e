-- Rows, missing rate, mean and stddev of every monitored feature per log day.
WITH vals AS (
    SELECT year || '-' || month || '-' || day AS dt, s.feature, s.sentinel, s.monitored,
           CASE WHEN regexp_full_match(string_split(string_split(param['predict_value_feature'], ',')[s.slot + 1], ':')[2],
                                       '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                THEN TRY_CAST(string_split(string_split(param['predict_value_feature'], ',')[s.slot + 1], ':')[2] AS DOUBLE)
           END AS v
    FROM model_log CROSS JOIN feature_slots s
    
)
SELECT dt, feature, count(*) AS n,
       round(100.0 * count(*) FILTER (WHERE v = sentinel) / count(*), 6) AS missing_pct,
       avg(v) FILTER (WHERE v <> sentinel) AS mean,
       stddev_samp(v) FILTER (WHERE v <> sentinel) AS stddev
FROM vals WHERE monitored GROUP BY dt, feature
