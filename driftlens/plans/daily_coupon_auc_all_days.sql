-- Exact coupon AUC of every log partition day; days without rows get zero counts.
WITH days AS (SELECT DISTINCT year || '-' || month || '-' || day AS dt FROM model_log),
preds AS (
    SELECT DISTINCT year || '-' || month || '-' || day AS dt,
           TRY_CAST(trim(param['id']) AS BIGINT) AS id,
           list_transform(TRY_CAST(json_extract(CASE WHEN json_valid(param['predict_value'])
                                                     THEN param['predict_value'] END,
                                                '$.concatenate') AS VARCHAR[]),
                          lambda x: TRY_CAST(x AS DOUBLE)) AS scores
    FROM model_log
    WHERE regexp_full_match(trim(param['id']), '[+-]?[0-9]+')
),
offers AS (SELECT DISTINCT dt, id, coupon AS level FROM coupon_offers WHERE coupon BETWEEN 4 AND 10),
pos AS (SELECT DISTINCT dt, id FROM redemptions WHERE fin = 1),
scored AS (
    SELECT o.dt, CASE WHEN p2.id IS NULL THEN 0 ELSE 1 END AS label,
           CASE WHEN 10 - o.level >= 0 THEN p.scores[10 - o.level + 1] END AS score
    FROM offers o JOIN preds p ON o.id = p.id AND o.dt = p.dt
    LEFT JOIN pos p2 ON p2.id = o.id AND p2.dt = o.dt
),
per_score AS (
    SELECT dt, score, sum(label) AS pos, sum(1 - label) AS neg
    FROM scored WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY dt, score
),
cum AS (
    SELECT dt, pos, neg,
           coalesce(sum(neg) OVER (PARTITION BY dt ORDER BY score
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
    FROM per_score
),
tot AS (
    SELECT dt, CAST(sum(pos) AS BIGINT) AS p, CAST(sum(neg) AS BIGINT) AS n,
           sum(pos * (below + neg / 2.0)) AS credit
    FROM cum GROUP BY dt
)
SELECT d.dt, coalesce(t.p, 0) AS positives, coalesce(t.n, 0) AS negatives,
       CASE WHEN t.p > 0 AND t.n > 0 THEN round(t.credit / (t.p * t.n), 6) END AS auc
FROM days d LEFT JOIN tot t ON t.dt = d.dt
