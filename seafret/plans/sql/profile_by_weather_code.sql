-- Non-null counts of the clean columns under each weather-code string.
SELECT weather_codes, count(*) AS n_rows,
       count(COLUMNS(* EXCLUDE (reading_id, weather_codes, loaded_at))) AS "n_\0"
FROM readings
WHERE weather_codes IS NOT NULL
GROUP BY weather_codes
