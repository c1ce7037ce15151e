-- Population stability index of every monitored feature per day against the first seven log days.
WITH vals AS (
    SELECT year || '-' || month || '-' || day AS dt, dense_rank() OVER (ORDER BY year, month, day) <= 7 AS is_base, f.feature,
           nullif(CASE WHEN regexp_full_match(string_split(string_split(param['predict_value_feature'], ',')[f.slot + 1], ':')[2],
                                              '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                       THEN TRY_CAST(string_split(string_split(param['predict_value_feature'], ',')[f.slot + 1], ':')[2] AS DOUBLE) END,
                  f.sentinel) AS v
    FROM model_log CROSS JOIN (SELECT * FROM feature_slots WHERE monitored) f
),
ranked AS (
    SELECT feature, v, cume_dist() OVER (PARTITION BY feature ORDER BY v) AS below FROM vals WHERE is_base AND v IS NOT NULL
),
cuts AS (
    SELECT DISTINCT r.feature, min(r.v) AS cut FROM ranked r CROSS JOIN range(1, 10) k(k)
    WHERE r.below >= k.k / 10.0 - 1e-12 GROUP BY r.feature, k.k
),
lists AS (SELECT feature, list(cut) AS cuts FROM cuts GROUP BY feature),
binned AS (
    SELECT CASE WHEN is_base THEN 'base' ELSE dt END AS period, v.feature,
           CASE WHEN v IS NULL THEN -1 ELSE len(list_filter(l.cuts, lambda c: c < v.v)) END AS bin
    FROM vals v LEFT JOIN lists l ON l.feature = v.feature
),
shares AS (
    SELECT period, feature, bin, count(*) / sum(count(*)) OVER (PARTITION BY period, feature) AS share FROM binned GROUP BY period, feature, bin
),
grid AS (
    SELECT p.period, b.feature, b.bin FROM (SELECT DISTINCT period FROM shares WHERE period <> 'base') p
    CROSS JOIN (SELECT DISTINCT feature, bin FROM shares) b
),
sides AS (
    SELECT g.period, g.feature, greatest(coalesce(c.share, 0), 0.0001) AS cur, greatest(coalesce(b.share, 0), 0.0001) AS base
    FROM grid g LEFT JOIN shares c ON c.period = g.period AND c.feature = g.feature AND c.bin = g.bin
    LEFT JOIN shares b ON b.period = 'base' AND b.feature = g.feature AND b.bin = g.bin
)
SELECT period AS dt, feature, sum((cur - base) * ln(cur / base)) AS psi FROM sides GROUP BY period, feature
