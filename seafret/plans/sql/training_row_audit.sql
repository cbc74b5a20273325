-- Each archived evening counted under the first reason that keeps it from training.
WITH classed AS (
    SELECT station_id, is_foggy_at_7pm,
           CASE WHEN is_foggy_at_7pm IS NULL THEN 'unlabelled'
                WHEN is_foggy_at_7pm_yesterday IS NULL THEN 'no yesterday'
                WHEN (local_date, station_id) NOT IN (
                    SELECT local_date, station_id FROM evening_archive WHERE COLUMNS(*) IS NOT NULL
                ) THEN 'other null'
                ELSE 'complete' END AS fate
    FROM evening_archive
)
SELECT station_id, count(*) AS n_rows,
       count(*) FILTER (fate = 'unlabelled') AS n_unlabelled,
       count(*) FILTER (fate = 'no yesterday') AS n_no_yesterday,
       count(*) FILTER (fate = 'other null') AS n_other_null,
       count(*) FILTER (fate = 'complete') AS n_complete,
       count(*) FILTER (fate = 'complete' AND is_foggy_at_7pm) AS n_complete_foggy,
       n_complete / n_rows AS kept_share
FROM classed
GROUP BY station_id
