-- Each reading against the first reading of the six and twelve hours before it.
-- Uses: timed_readings
WITH firsts AS (
    SELECT DISTINCT ON (station_id, micros) * FROM timed_readings ORDER BY reading_id
)
SELECT r.reading_id, r.station_id, r.timestamp,
       r.temp_c - a.temp_c AS temp_delta_6h,
       r.humidity_percent - a.humidity_percent AS humidity_delta_6h,
       r.visibility_km - a.visibility_km AS visibility_delta_6h,
       (r.micros - a.micros) / 60e6 AS span_6h_minutes,
       r.temp_c - b.temp_c AS temp_delta_12h,
       r.humidity_percent - b.humidity_percent AS humidity_delta_12h,
       r.visibility_km - b.visibility_km AS visibility_delta_12h,
       (r.micros - b.micros) / 60e6 AS span_12h_minutes
FROM timed_readings r
ASOF JOIN firsts a ON r.station_id = a.station_id AND r.micros - 6 * 3600000000 <= a.micros
ASOF JOIN firsts b ON r.station_id = b.station_id AND r.micros - 12 * 3600000000 <= b.micros
