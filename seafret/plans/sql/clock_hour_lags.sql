-- For each reading and lag, the latest reading that is that many whole hours old.
-- Uses: timed_readings
WITH lasts AS (
    SELECT DISTINCT ON (station_id, micros) * FROM timed_readings ORDER BY reading_id DESC
), questions AS (
    SELECT *, micros - hours * 3600000000 AS target
    FROM (SELECT *, unnest([1, 2, 3, 12, 24]) AS hours FROM timed_readings)
), answers AS (
    SELECT q.reading_id, q.station_id, q.timestamp,
           list(if(q.target - m.micros < 3600000000,
                   {t: m.temp_c, h: m.humidity_percent, v: m.visibility_km}, NULL)
                ORDER BY hours) AS ago
    FROM questions q
    ASOF LEFT JOIN lasts m ON q.station_id = m.station_id AND q.target >= m.micros
    GROUP BY ALL
)
SELECT reading_id, station_id, timestamp,
       ago[1].t AS temp_c_lag_1h, ago[2].t AS temp_c_lag_2h, ago[3].t AS temp_c_lag_3h,
       ago[4].t AS temp_c_lag_12h, ago[5].t AS temp_c_lag_24h,
       ago[1].h AS humidity_lag_1h, ago[2].h AS humidity_lag_2h, ago[3].h AS humidity_lag_3h,
       ago[4].h AS humidity_lag_12h, ago[5].h AS humidity_lag_24h,
       ago[1].v AS visibility_lag_1h, ago[2].v AS visibility_lag_2h, ago[3].v AS visibility_lag_3h,
       ago[4].v AS visibility_lag_12h, ago[5].v AS visibility_lag_24h
FROM answers
