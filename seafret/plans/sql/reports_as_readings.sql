-- The clean reports shaped like readings. Each delivery gets its own id, in the order of theirs.
-- Uses: clean_reports
SELECT row_number() OVER (ORDER BY report_id) AS reading_id, * EXCLUDE (report_id),
       NULL AS loaded_at
FROM clean_reports
