-- Code-point lengths of the score and trace texts per distinct log row.
SELECT DISTINCT log_id, CAST(length(param['predict_value']) AS INTEGER) AS predict_len,
       CAST(length(param['trace']) AS INTEGER) AS trace_len
FROM model_log
