-- The labelled archived evenings, cubed by network and season.
WITH labelled AS (
    SELECT station_id, coalesce(network, 'unknown') AS network, season, is_foggy_at_7pm
    FROM evening_archive
    LEFT JOIN stations USING (station_id)
    WHERE is_foggy_at_7pm IS NOT NULL
)
SELECT ['network_season', 'network', 'season', 'all'][grouping(network, season) + 1] AS level,
       network, season, count(*) AS n_evenings, count(*) FILTER (is_foggy_at_7pm) AS n_foggy,
       count(DISTINCT station_id) AS n_stations, n_foggy / n_evenings AS fog_frequency
FROM labelled
GROUP BY CUBE (network, season)
HAVING count(*) > 0
