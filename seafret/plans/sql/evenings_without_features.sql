-- The evenings in which no reading has all core sensors.
-- Uses: flagged_readings
SELECT pacific::DATE AS local_date, station_id, count(*) AS total_points,
       count(*) - count(temp_f) AS n_no_temp,
       count(*) - count(humidity_percent) AS n_no_humidity,
       count(*) - count(visibility_miles) AS n_no_visibility
FROM flagged_readings
WHERE in_evening
GROUP BY 1, 2
HAVING count(temp_f + humidity_percent + visibility_miles) = 0
