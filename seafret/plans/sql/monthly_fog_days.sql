-- Each station's evenings per month, with streaks found as runs of consecutive foggy dates.
-- Uses: evening_fog_labels
WITH days AS (
    SELECT *, date_trunc('month', local_date)::DATE AS month_start,
           local_date - row_number() OVER (PARTITION BY station_id, is_foggy_at_7pm
                                           ORDER BY local_date)::INTEGER AS run
    FROM evening_fog_labels
), streaks AS (
    SELECT *, count(*) FILTER (is_foggy_at_7pm) OVER (PARTITION BY station_id, month_start, run)
                  AS streak
    FROM days
)
SELECT station_id, month_start, count(*) AS n_evenings, count(is_foggy_at_7pm) AS n_labelled,
       count(*) FILTER (is_foggy_at_7pm) AS n_foggy,
       n_foggy / nullif(n_labelled, 0) AS fog_frequency, max(streak)::INTEGER AS longest_streak
FROM streaks
GROUP BY station_id, month_start
