-- Missing rate of every monitored feature per UTC hour, against the whole previous day.
WITH requests AS (
    SELECT DISTINCT ON (log_id) logged_at, string_split(param['predict_value_feature'], ',') AS pairs FROM model_log
),
vals AS (
    SELECT date_trunc('hour', logged_at) AS hour, f.feature,
           coalesce(CASE WHEN regexp_full_match(string_split(pairs[f.slot + 1], ':')[2], '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                         THEN TRY_CAST(string_split(pairs[f.slot + 1], ':')[2] AS DOUBLE) END = f.sentinel, false) AS missing
    FROM requests CROSS JOIN (SELECT * FROM feature_slots WHERE monitored) f
),
hours AS (
    SELECT hour, feature, count(*) AS requests, round(100.0 * count(*) FILTER (WHERE missing) / count(*), 6) AS missing_pct
    FROM vals GROUP BY hour, feature
),
days AS (
    SELECT date_trunc('day', hour) AS day, feature, round(100.0 * count(*) FILTER (WHERE missing) / count(*), 6) AS base_pct
    FROM vals GROUP BY 1, 2
)
SELECT h.hour, h.feature, h.requests, h.missing_pct, d.base_pct,
       CASE WHEN d.base_pct = 0 THEN h.missing_pct > 0
            ELSE abs((h.missing_pct - d.base_pct) * 100 / d.base_pct) >= 45 END AS alert
FROM hours h LEFT JOIN days d ON d.feature = h.feature AND d.day = date_trunc('day', h.hour) - INTERVAL 1 DAY
