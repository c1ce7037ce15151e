-- Slot 0 value text and score element 0 per distinct log row.
SELECT DISTINCT log_id,
       string_split(string_split(param['predict_value_feature'], ',')[1], ':')[2] AS age_text,
       TRY_CAST(TRY_CAST(json_extract(CASE WHEN json_valid(param['predict_value'])
                                           THEN param['predict_value'] END,
                                      '$.concatenate') AS VARCHAR[])[1] AS DOUBLE) AS score0
FROM model_log
