-- The labelled evenings of the same date at stations within 25 km, which is under 0.25° north.
-- Uses: evening_fog_labels
WITH placed AS (
    SELECT station_id, local_date, is_foggy_at_7pm AS foggy, floor(latitude * 4) AS band,
           radians(latitude) AS phi, radians(longitude) AS theta
    FROM evening_fog_labels
    JOIN stations USING (station_id)
    WHERE foggy IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT a.station_id AS station_a, b.station_id AS station_b,
       2 * 6371 * asin(least(1, sqrt(
           sin((b.phi - a.phi) / 2) ** 2
           + cos(a.phi) * cos(b.phi) * sin((b.theta - a.theta) / 2) ** 2
       ))) AS distance_km,
       count(*) AS n_evenings, count(*) FILTER (a.foggy = b.foggy) AS n_agree,
       count(*) FILTER (a.foggy AND b.foggy) AS n_both_foggy
FROM placed a
JOIN (SELECT *, band + unnest([-1, 0, 1]) AS near_band FROM placed) b
  ON a.local_date = b.local_date AND a.band = b.near_band AND a.station_id < b.station_id
WHERE distance_km <= 25
GROUP BY 1, 2, 3
