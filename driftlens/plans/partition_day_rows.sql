-- Rows per partition day and rows logged on an earlier UTC date.
SELECT year || '-' || month || '-' || day AS dt, count(*) AS rows,
       count(*) FILTER (WHERE CAST(timezone('UTC', logged_at) AS DATE)
                              < CAST(year || '-' || month || '-' || day AS DATE)) AS late
FROM model_log GROUP BY 1
