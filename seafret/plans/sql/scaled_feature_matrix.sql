-- Each complete evening's standardised features.
-- Uses: scaler_statistics, complete_evenings AS evening_archive, evening_inputs
WITH cells AS (
    SELECT id.*, unnest(features) AS x, generate_subscripts(features, 1) AS position
    FROM evening_inputs
)
SELECT local_date, station_id, label, list((x - mean) / scale ORDER BY position) AS features
FROM cells
JOIN scaler_statistics USING (position)
GROUP BY ALL
