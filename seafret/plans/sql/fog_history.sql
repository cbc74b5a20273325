-- The fog flags of the rows before each reading.
-- Uses: timed_readings
SELECT reading_id, station_id, timestamp, is_foggy,
       avg(is_foggy::INTEGER) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
           AS foggy_share_3,
       avg(is_foggy::INTEGER) OVER (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
           AS foggy_share_24,
       (micros - max(if(is_foggy, micros, NULL))
                 OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / 60e6
           AS minutes_since_fog
FROM timed_readings
WINDOW series AS (PARTITION BY station_id ORDER BY number)
