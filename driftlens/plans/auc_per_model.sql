-- Exact coupon AUC of 2024-03-10 per model version (NULL model is one group).
WITH preds AS (
    SELECT DISTINCT param['model'] AS model, TRY_CAST(trim(param['id']) AS BIGINT) AS id,
           list_transform(TRY_CAST(json_extract(CASE WHEN json_valid(param['predict_value'])
                                                     THEN param['predict_value'] END,
                                                '$.concatenate') AS VARCHAR[]),
                          lambda x: TRY_CAST(x AS DOUBLE)) AS scores
    FROM model_log
    WHERE year = '2024' AND month = '03' AND day = '10'
      AND regexp_full_match(trim(param['id']), '[+-]?[0-9]+')
),
offers AS (SELECT DISTINCT id, coupon AS level FROM coupon_offers
           WHERE dt = '2024-03-10' AND coupon BETWEEN 4 AND 10),
pos AS (SELECT DISTINCT id FROM redemptions WHERE dt = '2024-03-10' AND fin = 1),
scored AS (
    SELECT p.model, CASE WHEN p2.id IS NULL THEN 0 ELSE 1 END AS label,
           CASE WHEN 10 - o.level >= 0 THEN p.scores[10 - o.level + 1] END AS score
    FROM offers o JOIN preds p ON o.id = p.id LEFT JOIN pos p2 ON p2.id = o.id
),
per_score AS (
    SELECT model, score, sum(label) AS pos, sum(1 - label) AS neg
    FROM scored WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY model, score
),
cum AS (
    SELECT model, pos, neg,
           coalesce(sum(neg) OVER (PARTITION BY model ORDER BY score
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
    FROM per_score
)
SELECT model, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN round(sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)), 6) END AS auc
FROM cum GROUP BY model
