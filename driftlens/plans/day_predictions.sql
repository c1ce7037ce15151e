-- Log rows of the 2024-03-10 partition with the id text and decoded score vector.
SELECT log_id, param['id'] AS id,
       list_transform(TRY_CAST(json_extract(CASE WHEN json_valid(param['predict_value'])
                                                 THEN param['predict_value'] END,
                                            '$.concatenate') AS VARCHAR[]),
                      lambda x: TRY_CAST(x AS DOUBLE)) AS scores
FROM model_log
WHERE year = '2024' AND month = '03' AND day = '10'
