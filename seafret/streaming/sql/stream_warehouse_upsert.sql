-- The clean report with the highest id for each station and time.
-- Uses: clean_reports
SELECT *
FROM clean_reports
WHERE timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, timestamp ORDER BY report_id DESC) = 1
