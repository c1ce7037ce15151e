-- id, model and trace map values per distinct log row.
SELECT DISTINCT log_id, param['id'] AS id, param['model'] AS model, param['trace'] AS trace
FROM model_log
