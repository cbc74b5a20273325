-- The readings without a time and those without a temperature.
SELECT 'timestamp' AS column_name, count(*) AS rows_checked,
       count(*) - count(timestamp) AS failures,
       count(DISTINCT station_id) FILTER (timestamp IS NULL) AS stations_affected,
       count(*) = count(timestamp) AS passed
FROM readings
UNION ALL
SELECT 'temp_f', count(*), count(*) - count(temp_f),
       count(DISTINCT station_id) FILTER (temp_f IS NULL), count(*) = count(temp_f)
FROM readings
