-- Mean score and redemption rate per log day and coupon level over the distinct labelled rows.
WITH preds AS (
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
    SELECT o.dt, CAST(o.level AS INTEGER) AS level, CASE WHEN p2.id IS NULL THEN 0 ELSE 1 END AS label,
           CASE WHEN 10 - o.level >= 0 THEN p.scores[10 - o.level + 1] END AS score
    FROM offers o JOIN preds p ON o.id = p.id AND o.dt = p.dt
    LEFT JOIN pos p2 ON p2.id = o.id AND p2.dt = o.dt
)
SELECT dt, level, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives,
       avg(score) AS mean_score, avg(CAST(label AS DOUBLE)) AS redemption_rate
FROM scored WHERE score IS NOT NULL AND NOT isnan(score)
GROUP BY dt, level
