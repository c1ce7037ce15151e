-- One row per element of each distinct log row's score vector.
WITH vec AS (
    SELECT DISTINCT log_id,
           TRY_CAST(json_extract(CASE WHEN json_valid(param['predict_value'])
                                      THEN param['predict_value'] END,
                                 '$.concatenate') AS VARCHAR[]) AS t
    FROM model_log
)
SELECT log_id, CAST(i - 1 AS INTEGER) AS idx, TRY_CAST(t[i] AS DOUBLE) AS score
FROM vec, range(1, len(t) + 1) AS r(i)
WHERE t IS NOT NULL
