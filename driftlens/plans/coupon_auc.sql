-- Exact ROC AUC of the coupon scores of 2024-03-10 (ties count one half).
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
pos AS (
    SELECT DISTINCT id FROM redemptions WHERE dt = '2024-03-10' AND fin = 1
),
rows_ AS (
    SELECT CASE WHEN p2.id IS NULL THEN 0 ELSE 1 END AS label,
           CASE WHEN 10 - o.level >= 0 THEN p.scores[10 - o.level + 1] END AS score
    FROM offers o JOIN preds p ON o.id = p.id
    LEFT JOIN pos p2 ON p2.id = o.id
),
scored AS (SELECT * FROM rows_ WHERE score IS NOT NULL AND NOT isnan(score)),
per_score AS (
    SELECT score, sum(label) AS pos, sum(1 - label) AS neg FROM scored GROUP BY score
),
cum AS (
    SELECT pos, neg,
           coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
    FROM per_score
),
tot AS (
    SELECT CAST(coalesce(sum(pos), 0) AS BIGINT) AS p, CAST(coalesce(sum(neg), 0) AS BIGINT) AS n,
           sum(pos * (below + neg / 2.0)) AS credit
    FROM cum
)
SELECT '2024-03-10' AS dt, p AS positives, n AS negatives,
       CASE WHEN p > 0 AND n > 0 THEN round(credit / (p * n), 6) END AS auc
FROM tot
