-- Each station's evenings with their counts and label.
-- Uses: flagged_readings
SELECT pacific::DATE AS local_date, station_id, count(*) AS n_readings,
       count(is_foggy) AS total_valid_points, count(*) FILTER (is_foggy) AS foggy_points,
       foggy_points / nullif(total_valid_points, 0) AS fog_fraction,
       fog_fraction >= 0.7 AS is_foggy_at_7pm
FROM flagged_readings
WHERE in_evening
GROUP BY 1, 2
