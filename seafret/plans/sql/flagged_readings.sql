-- Each reading with its Pacific time, the parts of the fog rule and its verdict.
SELECT *,
       timezone('America/Los_Angeles', timestamp) AS pacific,
       pacific::TIME >= TIME '18:30:00' AND pacific::TIME < TIME '21:00:00' AS in_evening,
       least(if(sky_cover_1 = 'OVC', sky_altitude_1_ft, NULL),
             if(sky_cover_2 = 'OVC', sky_altitude_2_ft, NULL),
             if(sky_cover_3 = 'OVC', sky_altitude_3_ft, NULL)) AS lowest_overcast,
       if(sky_cover_1 = '<NA>',
          visibility_miles * 1.60934 <= 0.5 OR weather_codes = 'FG' OR NULL,
          false) AS verdict_without_overcast,
       if(lowest_overcast < 1500.5, true, verdict_without_overcast) AS is_foggy
FROM readings
