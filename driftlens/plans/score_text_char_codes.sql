-- Code point of the character at zero-based position 18 of the score text.
SELECT DISTINCT log_id,
       CASE WHEN length(param['predict_value']) >= 19
            THEN CAST(unicode(substring(param['predict_value'], 19, 1)) AS DOUBLE) END AS code
FROM model_log
