-- Hourly means, and interpolated rows for outages of one to three hours.
-- Uses: timed_readings
WITH hours AS (
    SELECT station_id, date_trunc('hour', timezone('UTC', timestamp)) AS start, count(*) AS n,
           avg(temp_c) AS t, avg(humidity_percent) AS h, avg(visibility_km) AS v,
           min(number) AS first_number, max(number) AS last_number
    FROM timed_readings
    GROUP BY ALL
), outages AS (
    SELECT a, b, date_diff('hour', a.start, b.start) AS distance, unnest([1, 2, 3]) AS step
    FROM hours a
    JOIN hours b ON b.station_id = a.station_id AND b.first_number = a.last_number + 1
)
SELECT station_id, timezone('UTC', start) AS hour_start, n AS n_readings,
       t AS temp_c, h AS humidity_percent, v AS visibility_km
FROM hours
UNION ALL
SELECT a.station_id, timezone('UTC', a.start + to_hours(step)), 0,
       a.t + (b.t - a.t) * step / distance, a.h + (b.h - a.h) * step / distance,
       a.v + (b.v - a.v) * step / distance
FROM outages
WHERE distance <= 4 AND step < distance
