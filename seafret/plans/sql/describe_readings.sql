-- Summary statistics of each numeric column. The outer join keeps all columns without rows.
WITH padded AS (
    SELECT reading_id, COLUMNS('itude|_(f|percent|deg|kt|in|inhg|miles)$')
    FROM (SELECT 1) LEFT JOIN readings ON true
)
SELECT column_name, count(x) AS n_values, count(reading_id) - count(x) AS n_null,
       avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM padded UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (reading_id))))
GROUP BY column_name
