-- The altimeter against its value one and three rows earlier.
-- Uses: timed_readings
SELECT reading_id, station_id, timestamp, altimeter_inhg,
       altimeter_inhg - lag(altimeter_inhg, 1) OVER series AS pressure_delta_1,
       altimeter_inhg - lag(altimeter_inhg, 3) OVER series AS pressure_delta_3,
       pressure_delta_3 / nullif((micros - lag(micros, 3) OVER series) / 3600e6, 0)
           AS inhg_per_hour,
       ['falling', 'steady', 'rising'][sign(pressure_delta_3) + 2] AS tendency
FROM timed_readings
WINDOW series AS (PARTITION BY station_id ORDER BY number)
