-- Each station's readings by the first branch of the fog rule that fits.
-- Uses: flagged_readings
WITH decided AS (
    SELECT station_id, is_foggy,
           CASE WHEN lowest_overcast < 1500.5 THEN 'overcast'
                WHEN is_foggy AND visibility_miles * 1.60934 <= 0.5 THEN 'visibility'
                WHEN is_foggy THEN 'code' END AS cause
    FROM flagged_readings
)
SELECT station_id, count(*) AS n_readings,
       count(*) FILTER (cause = 'overcast') AS n_low_overcast,
       count(*) FILTER (cause = 'visibility') AS n_low_visibility,
       count(*) FILTER (cause = 'code') AS n_fog_code,
       count(*) - count(is_foggy) AS n_unknown,
       count(*) FILTER (NOT is_foggy) AS n_clear,
       avg(is_foggy::INTEGER) AS foggy_share
FROM decided
GROUP BY station_id
