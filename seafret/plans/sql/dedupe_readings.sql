-- The highest reading id of each station and time.
WITH timed AS (
    SELECT * EXCLUDE (loaded_at) FROM readings WHERE timestamp IS NOT NULL
), variants AS (
    SELECT station_id, timestamp, count(*) > 1 AS conflicting
    FROM (SELECT DISTINCT * EXCLUDE (reading_id) FROM timed)
    GROUP BY ALL
)
SELECT timed.*, count(*) OVER versions AS n_versions, conflicting
FROM timed
JOIN variants USING (station_id, timestamp)
WINDOW versions AS (PARTITION BY station_id, timestamp)
QUALIFY reading_id = max(reading_id) OVER versions
