-- Runs of wanted days without a reading, found by spelling out every wanted day.
WITH wanted AS (
    SELECT station_id,
           unnest(range(DATE '2023-08-01', DATE '2024-09-01', INTERVAL 1 DAY))::DATE AS day
    FROM stations
    WHERE tracked
), uncovered AS (
    SELECT * FROM wanted
    EXCEPT
    SELECT station_id, timezone('UTC', timestamp)::DATE FROM readings
), runs AS (
    SELECT *, day - row_number() OVER (PARTITION BY station_id ORDER BY day)::INTEGER AS run
    FROM uncovered
)
SELECT station_id, min(day) AS range_start, max(day) + 1 AS range_end, count(*)::INTEGER AS n_days
FROM runs
GROUP BY station_id, run
