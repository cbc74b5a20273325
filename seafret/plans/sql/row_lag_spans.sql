-- The time between each timed reading and the ones 1, 2, 3, 12 and 24 places before it.
WITH placed AS (
    SELECT station_id, epoch_us(timestamp) AS micros,
           row_number() OVER (PARTITION BY station_id ORDER BY timestamp) AS place
    FROM readings
    WHERE timestamp IS NOT NULL
), spans AS (
    SELECT later.station_id, lag_rows, (later.micros - earlier.micros) / 3600e6 AS hours
    FROM (SELECT *, unnest([1, 2, 3, 12, 24]) AS lag_rows FROM placed) later
    JOIN placed earlier
      ON earlier.station_id = later.station_id AND earlier.place = later.place - lag_rows
)
SELECT station_id, lag_rows, count(*) AS n_lags, min(hours) AS min_hours, avg(hours) AS mean_hours,
       max(hours) AS max_hours, avg((abs(hours - lag_rows) < 0.5)::INTEGER) AS true_to_name_share
FROM spans
GROUP BY 1, 2
