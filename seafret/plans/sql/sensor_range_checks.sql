-- Each reading once for every physical rule it breaks.
WITH checks AS (
    SELECT reading_id, station_id, timestamp, unnest([
        ('humidity_range', humidity_percent, humidity_percent NOT BETWEEN 0 AND 100),
        ('direction_range', wind_direction_deg, wind_direction_deg NOT BETWEEN 0 AND 360),
        ('negative_visibility', visibility_miles, visibility_miles < 0),
        ('dewpoint_above_temp', dewpoint_f, dewpoint_f > temp_f),
        ('gust_below_wind', wind_gust_kt, wind_gust_kt < wind_speed_kt),
        ('future_time', NULL, timestamp > loaded_at)
    ]) AS outcome
    FROM readings
)
SELECT reading_id, station_id, timestamp, outcome[1] AS check_name, outcome[2] AS bad_value
FROM checks
WHERE outcome[3]
