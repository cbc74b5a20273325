-- Every date between the first and last labelled evening with its own and its week's share.
-- Uses: evening_fog_labels
WITH dates AS (
    SELECT unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY))::DATE
               AS local_date
    FROM evening_fog_labels
    WHERE is_foggy_at_7pm IS NOT NULL
), counts AS (
    SELECT local_date, count(is_foggy_at_7pm) AS n_labelled,
           count(*) FILTER (is_foggy_at_7pm) AS n_foggy
    FROM dates
    LEFT JOIN evening_fog_labels USING (local_date)
    GROUP BY local_date
)
SELECT local_date, dayofweek(local_date)::INTEGER + 1 AS day_of_week, n_labelled, n_foggy,
       n_foggy / nullif(n_labelled, 0) AS foggy_share,
       sum(n_foggy) OVER seven / nullif(sum(n_labelled) OVER seven, 0) AS foggy_share_7d
FROM counts
WINDOW seven AS (ORDER BY local_date ROWS 6 PRECEDING)
