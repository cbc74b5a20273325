-- Pearson's coefficient per station and over all of them.
-- Uses: flagged_readings
SELECT station_id, count(*) AS n_readings, count(*) FILTER (is_foggy) AS n_foggy,
       avg(humidity_percent) FILTER (is_foggy) AS humidity_foggy,
       avg(humidity_percent) FILTER (NOT is_foggy) AS humidity_clear,
       if(count(DISTINCT humidity_percent) > 1 AND count(DISTINCT is_foggy) > 1,
          corr(humidity_percent, is_foggy::INTEGER), NULL) AS correlation
FROM flagged_readings
WHERE is_foggy IS NOT NULL AND humidity_percent IS NOT NULL
GROUP BY ROLLUP (station_id)
