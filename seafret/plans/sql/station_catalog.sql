-- Each reporting station with its listing, history and last known position.
-- Uses: flagged_readings
WITH history AS (
    SELECT station_id, count(*) AS n_readings, min(timestamp) AS first_time,
           max(timestamp) AS last_time, count(DISTINCT pacific::DATE) AS n_days
    FROM flagged_readings
    GROUP BY station_id
), positions AS (
    SELECT DISTINCT ON (station_id) station_id, longitude, latitude
    FROM readings
    WHERE timestamp IS NOT NULL AND longitude + latitude IS NOT NULL
    ORDER BY timestamp DESC, reading_id DESC
)
SELECT station_id, stations.station_id IS NOT NULL AS listed, station_name, network, n_readings,
       first_time, last_time, n_days, positions.longitude, positions.latitude
FROM history
LEFT JOIN positions USING (station_id)
LEFT JOIN stations USING (station_id)
