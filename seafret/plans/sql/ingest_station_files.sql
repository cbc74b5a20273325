-- The clean lines of the accepted downloads.
-- Uses: file_lines AS raw_reports, clean_reports
SELECT report_id AS attempt_id, * EXCLUDE (report_id) FROM clean_reports
