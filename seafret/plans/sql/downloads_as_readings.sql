-- The last clean line of each station and time in the accepted files, shaped like readings.
-- Uses: accepted_files AS downloads, numbered_lines AS raw_reports, clean_reports
SELECT DISTINCT ON (station_id, timestamp)
       report_id AS reading_id, * EXCLUDE (report_id), NULL AS loaded_at
FROM clean_reports
WHERE timestamp IS NOT NULL
ORDER BY report_id DESC
