-- Logged features against the user's latest earlier serving row, per UTC day and feature.
WITH requests AS (
    SELECT DISTINCT ON (log_id) log_id, user_id, logged_at, string_split(param['predict_value_feature'], ',') AS pairs FROM model_log
),
served AS (
    SELECT uid, served_at, max(serve_id) AS serve_id FROM online_profile GROUP BY uid, served_at
),
matched AS (
    SELECT r.*, s.serve_id FROM requests r ASOF LEFT JOIN served s ON r.user_id = s.uid AND r.logged_at >= s.served_at
),
sides AS (
    SELECT strftime(m.logged_at, '%Y-%m-%d') AS dt, f.feature, m.serve_id,
           CASE WHEN regexp_full_match(string_split(m.pairs[f.slot + 1], ':')[2], '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                THEN nullif(TRY_CAST(string_split(m.pairs[f.slot + 1], ':')[2] AS DOUBLE), f.sentinel) END AS logged,
           CASE f.feature WHEN 'age' THEN CAST(o.user_age AS DOUBLE) WHEN 'order_num' THEN CAST(o.orders_cnt AS DOUBLE)
                          ELSE CASE WHEN NOT isnan(o.avg_amt) THEN o.avg_amt END END AS served
    FROM matched m LEFT JOIN online_profile o ON o.serve_id = m.serve_id
    CROSS JOIN (SELECT * FROM feature_slots WHERE feature IN ('age', 'order_num', 'avg_amount')) f
)
SELECT dt, feature, count(*) AS requests, count(*) FILTER (WHERE serve_id IS NULL) AS unserved,
       count(*) FILTER (WHERE serve_id IS NOT NULL AND (logged IS NULL) <> (served IS NULL)) AS one_missing,
       count(*) FILTER (WHERE serve_id IS NOT NULL AND logged <> served) AS differing
FROM sides GROUP BY dt, feature
