-- Consecutive timestamps of a station that lie more than two hours apart.
-- Uses: timed_readings
SELECT a.station_id, a.timestamp AS gap_start, b.timestamp AS gap_end,
       (b.micros - a.micros) / 60e6 AS gap_minutes,
       row_number() OVER (PARTITION BY a.station_id
                          ORDER BY b.micros - a.micros DESC, a.micros)::INTEGER AS gap_rank
FROM timed_readings a
JOIN timed_readings b ON b.station_id = a.station_id AND b.number = a.number + 1
WHERE b.micros - a.micros > 7200e6
