-- Every log row with one double column per feature slot.
SELECT log_id,
       CASE WHEN regexp_full_match(string_split(string_split(param['predict_value_feature'], ',')[1], ':')[2], '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(string_split(string_split(param['predict_value_feature'], ',')[1], ':')[2] AS DOUBLE) END AS age,
       CASE WHEN regexp_full_match(string_split(string_split(param['predict_value_feature'], ',')[2], ':')[2], '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(string_split(string_split(param['predict_value_feature'], ',')[2], ':')[2] AS DOUBLE) END AS order_num,
       CASE WHEN regexp_full_match(string_split(string_split(param['predict_value_feature'], ',')[3], ':')[2], '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(string_split(string_split(param['predict_value_feature'], ',')[3], ':')[2] AS DOUBLE) END AS active_days,
       CASE WHEN regexp_full_match(string_split(string_split(param['predict_value_feature'], ',')[4], ':')[2], '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(string_split(string_split(param['predict_value_feature'], ',')[4], ':')[2] AS DOUBLE) END AS avg_amount,
       CASE WHEN regexp_full_match(string_split(string_split(param['predict_value_feature'], ',')[5], ':')[2], '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(string_split(string_split(param['predict_value_feature'], ',')[5], ':')[2] AS DOUBLE) END AS coupon_used,
       CASE WHEN regexp_full_match(string_split(string_split(param['predict_value_feature'], ',')[6], ':')[2], '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(string_split(string_split(param['predict_value_feature'], ',')[6], ':')[2] AS DOUBLE) END AS tenure_days,
       CASE WHEN regexp_full_match(string_split(string_split(param['predict_value_feature'], ',')[7], ':')[2], '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(string_split(string_split(param['predict_value_feature'], ',')[7], ':')[2] AS DOUBLE) END AS last_login_gap,
       CASE WHEN regexp_full_match(string_split(string_split(param['predict_value_feature'], ',')[8], ':')[2], '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(string_split(string_split(param['predict_value_feature'], ',')[8], ':')[2] AS DOUBLE) END AS city_level
FROM model_log
