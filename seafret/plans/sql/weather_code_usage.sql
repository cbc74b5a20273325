-- The readings that hold each single weather code.
-- Uses: flagged_readings
WITH codes AS (
    SELECT *, unnest(list_distinct(string_split(weather_codes, ' '))) AS code
    FROM flagged_readings
    WHERE weather_codes NOT IN ('<NA>', 'nan')
)
SELECT code, count(*) AS n_readings, count(DISTINCT station_id) AS n_stations,
       count(*) FILTER (weather_codes = code) AS n_alone,
       count(*) FILTER (is_foggy) AS n_foggy,
       count(*) - count(is_foggy) AS n_unknown,
       count(*) FILTER (NOT is_foggy) AS n_clear
FROM codes
WHERE code <> ''
GROUP BY code
