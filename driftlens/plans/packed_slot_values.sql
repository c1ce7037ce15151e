-- Raw value text of every slot's pair per distinct log row.
SELECT DISTINCT l.log_id, s.slot,
       string_split(string_split(l.param['predict_value_feature'], ',')[s.slot + 1], ':')[2] AS value
FROM model_log l CROSS JOIN feature_slots s
