-- The flagged readings that have a time, in metric units and numbered within their station.
-- Uses: flagged_readings
SELECT *, (temp_f - 32) * 5 / 9 AS temp_c, visibility_miles * 1.60934 AS visibility_km,
       epoch_us(timestamp) AS micros,
       row_number() OVER (PARTITION BY station_id ORDER BY timestamp, reading_id) AS number
FROM flagged_readings
WHERE timestamp IS NOT NULL
