-- The Pacific minute of each reading, binned and on a circle.
-- Uses: flagged_readings
SELECT reading_id, station_id, timestamp,
       (60 * hour(pacific) + minute(pacific))::INTEGER AS minute_of_day,
       ['night', 'morning', 'afternoon', 'evening'][hour(pacific) // 6 + 1] AS day_bin,
       sin(2 * pi() * minute_of_day / 1440) AS time_sin,
       cos(2 * pi() * minute_of_day / 1440) AS time_cos
FROM flagged_readings
