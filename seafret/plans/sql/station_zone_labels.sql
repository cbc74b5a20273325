-- Evening labels by the listed zone of each station. DuckDB also lists abbreviations such as PST;
-- the three-letter names that are IANA zones are spelled out.
-- Uses: flagged_readings
WITH iana_zones AS (
    SELECT name
    FROM pg_timezone_names()
    WHERE length(name) <> 3 OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC',
                                        'ROK', 'UCT', 'UTC', 'WET')
), zoned AS (
    SELECT station_id, is_foggy,
           if(time_zone IN (FROM iana_zones), time_zone, 'America/Los_Angeles') AS zone_used,
           timestamp
    FROM flagged_readings
    LEFT JOIN stations USING (station_id)
)
SELECT timezone(zone_used, timestamp)::DATE AS local_date, station_id, zone_used,
       count(is_foggy) AS total_valid_points, count(*) FILTER (is_foggy) AS foggy_points,
       foggy_points / nullif(total_valid_points, 0) >= 0.7 AS is_foggy_at_7pm
FROM zoned
WHERE strftime(timezone(zone_used, timestamp), '%H:%M') BETWEEN '18:30' AND '20:59'
GROUP BY 1, 2, 3
