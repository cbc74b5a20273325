-- Each station's last reading and its last fog.
-- Uses: timed_readings
SELECT station_id, reading_id, timestamp, temp_c, humidity_percent, visibility_km, is_foggy,
       max(if(is_foggy, timestamp, NULL)) OVER station AS last_foggy_at
FROM timed_readings
WINDOW station AS (PARTITION BY station_id)
QUALIFY number = max(number) OVER station
