-- Share of sentinel-valued features per log day, over every slot.
WITH vals AS (
    SELECT year || '-' || month || '-' || day AS dt, s.feature, s.sentinel, s.monitored,
           CASE WHEN regexp_full_match(string_split(string_split(param['predict_value_feature'], ',')[s.slot + 1], ':')[2],
                                       '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                THEN TRY_CAST(string_split(string_split(param['predict_value_feature'], ',')[s.slot + 1], ':')[2] AS DOUBLE)
           END AS v
    FROM model_log CROSS JOIN feature_slots s
    
)
SELECT dt, feature, round(100.0 * count(*) FILTER (WHERE v = sentinel) / count(*), 6) AS sentinel_pct
FROM vals GROUP BY dt, feature
