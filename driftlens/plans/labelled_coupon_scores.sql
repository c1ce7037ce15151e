-- Distinct labelled (id, level, label, score) rows of 2024-03-10, NULL scores kept.
WITH preds AS (
    SELECT DISTINCT TRY_CAST(trim(param['id']) AS BIGINT) AS id,
           list_transform(TRY_CAST(json_extract(CASE WHEN json_valid(param['predict_value'])
                                                     THEN param['predict_value'] END,
                                                '$.concatenate') AS VARCHAR[]),
                          lambda x: TRY_CAST(x AS DOUBLE)) AS scores
    FROM model_log
    WHERE year = '2024' AND month = '03' AND day = '10'
      AND regexp_full_match(trim(param['id']), '[+-]?[0-9]+')
),
offers AS (
    SELECT DISTINCT id, coupon AS level FROM coupon_offers
    WHERE dt = '2024-03-10' AND coupon BETWEEN 4 AND 10
),
pos AS (SELECT DISTINCT id FROM redemptions WHERE dt = '2024-03-10' AND fin = 1)
SELECT o.id, CAST(o.level AS INTEGER) AS level,
       CAST(CASE WHEN p2.id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS label,
       CASE WHEN 10 - o.level >= 0 THEN p.scores[10 - o.level + 1] END AS score
FROM offers o JOIN preds p ON o.id = p.id
LEFT JOIN pos p2 ON p2.id = o.id
