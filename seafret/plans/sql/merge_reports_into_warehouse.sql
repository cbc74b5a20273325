-- The newest report of each station and time, or else its newest reading.
-- Uses: stream_warehouse_upsert AS news, dedupe_readings AS stored
SELECT news.* EXCLUDE (report_id), report_id AS source_id,
       if(reading_id IS NULL, 'inserted', 'updated') AS action
FROM news
LEFT JOIN stored USING (station_id, timestamp)
UNION ALL
SELECT * EXCLUDE (reading_id, n_versions, conflicting), reading_id, 'kept'
FROM stored
ANTI JOIN news USING (station_id, timestamp)
