-- Pipe-delimited report line per ranked drift alert of 2024-03-08 against 2024-03-07.
WITH vals AS (
    SELECT year || '-' || month || '-' || day AS dt, s.feature, s.sentinel, s.monitored,
           CASE WHEN regexp_full_match(string_split(string_split(param['predict_value_feature'], ',')[s.slot + 1], ':')[2],
                                       '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                THEN TRY_CAST(string_split(string_split(param['predict_value_feature'], ',')[s.slot + 1], ':')[2] AS DOUBLE)
           END AS v
    FROM model_log CROSS JOIN feature_slots s
    WHERE year = '2024' AND month = '03' AND day IN ('07', '08')
),
prof AS (
    SELECT dt, feature, count(*) AS n,
           round(100.0 * count(*) FILTER (WHERE v = sentinel) / count(*), 6) AS miss,
           avg(v) FILTER (WHERE v <> sentinel) AS mean,
           round(stddev_samp(v) FILTER (WHERE v <> sentinel), 6) AS stddev,
           quantile_cont(v, 0.25) FILTER (WHERE v <> sentinel) AS p25,
           quantile_cont(v, 0.5) FILTER (WHERE v <> sentinel) AS p50,
           quantile_cont(v, 0.75) FILTER (WHERE v <> sentinel) AS p75
    FROM vals WHERE monitored GROUP BY dt, feature
),
cmp AS (
    SELECT f.feature, (b.n IS NULL OR c.n IS NULL) AS no_data, b.miss AS bp, c.miss AS cp,
           CASE WHEN b.miss <> 0 THEN (c.miss - b.miss) * 100.0 / b.miss END AS chg,
           list_sort(list_filter([
               {'diff': abs((c.mean - b.mean) * 2 / nullif(c.mean + b.mean, 0)) * 100, 'statistic': 'mean'},
               {'diff': abs((c.stddev - b.stddev) * 2 / nullif(c.stddev + b.stddev, 0)) * 100, 'statistic': 'stddev'},
               {'diff': abs((c.p25 - b.p25) * 2 / nullif(c.p25 + b.p25, 0)) * 100, 'statistic': 'p25'},
               {'diff': abs((c.p50 - b.p50) * 2 / nullif(c.p50 + b.p50, 0)) * 100, 'statistic': 'p50'},
               {'diff': abs((c.p75 - b.p75) * 2 / nullif(c.p75 + b.p75, 0)) * 100, 'statistic': 'p75'}
           ], lambda x: x.diff > 10)) AS br
    FROM feature_slots f
    LEFT JOIN prof b ON b.feature = f.feature AND b.dt = '2024-03-07'
    LEFT JOIN prof c ON c.feature = f.feature AND c.dt = '2024-03-08'
    WHERE f.monitored
),
alerts AS (
    SELECT feature,
           CASE WHEN NOT no_data THEN chg END AS missing_change_pct,
           CASE WHEN no_data THEN NULL
                WHEN len(br) > 0 THEN round(list_max(list_transform(br, lambda x: x.diff)), 2)
                ELSE 0.0 END AS severity,
           CASE WHEN no_data THEN 'no data'
                WHEN len(br) > 0 THEN array_to_string(list_transform(br,
                     lambda x: x.statistic || ' ' || printf('%.2f', round(x.diff, 2))), ', ')
                ELSE 'missing rate' END AS detail
    FROM cmp
    WHERE no_data OR len(br) > 0 OR abs(chg) >= 10 OR (bp = 0 AND cp > 0)
),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY severity DESC NULLS LAST, feature) AS INTEGER) AS rank, *
    FROM alerts
)
SELECT rank, feature || '|10.0|' || coalesce(printf('%.2f', round(missing_change_pct, 2)), '') || '|' || detail AS line
FROM ranked
