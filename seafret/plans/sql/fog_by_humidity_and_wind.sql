-- Known readings by humidity band and wind sector.
-- Uses: flagged_readings
SELECT least(floor(humidity_percent / 10), 9)::INTEGER * 10 AS humidity_band,
       CASE WHEN wind_speed_kt = 0 THEN 'calm'
            WHEN wind_direction_deg BETWEEN 0 AND 360
            THEN ['N', 'E', 'S', 'W', 'N'][floor((wind_direction_deg + 45) / 90)::INTEGER + 1]
            ELSE 'unknown' END AS wind_sector,
       count(*) AS n_readings, count(*) FILTER (is_foggy) AS n_foggy,
       n_foggy / n_readings AS foggy_share
FROM flagged_readings
WHERE is_foggy IS NOT NULL AND humidity_percent BETWEEN 0 AND 100
GROUP BY 1, 2
