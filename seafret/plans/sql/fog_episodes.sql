-- Foggy readings grouped by how many breaks came before them.
-- Uses: timed_readings
WITH linked AS (
    SELECT *, lag(is_foggy) OVER series AND micros - lag(micros) OVER series <= 7200e6 AS continues
    FROM timed_readings
    WHERE is_foggy IS NOT NULL
    WINDOW series AS (PARTITION BY station_id ORDER BY number)
), foggy AS (
    SELECT *, count_if(continues IS NOT TRUE) OVER (PARTITION BY station_id ORDER BY number)
                  AS episode
    FROM linked
    WHERE is_foggy
)
SELECT arg_min(reading_id, number) AS first_reading_id, station_id, min(timestamp) AS onset,
       max(timestamp) AS last_seen, (max(micros) - min(micros)) / 60e6 AS duration_minutes,
       count(*) AS n_readings, min(visibility_km) AS min_visibility_km
FROM foggy
GROUP BY station_id, episode
