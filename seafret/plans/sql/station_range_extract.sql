-- The tracked stations' reports within the study range.
-- Uses: parsed_reports
SELECT station, count(*) AS n_rows, count(DISTINCT parsed_time) AS n_times,
       min(parsed_time) AS first_time, max(parsed_time) AS last_time
FROM parsed_reports
WHERE station IN (SELECT station_id FROM stations WHERE tracked)
  AND parsed_time >= TIMESTAMPTZ '2023-08-01 00:00:00+00'
  AND parsed_time < TIMESTAMPTZ '2024-09-01 00:00:00+00'
GROUP BY station
