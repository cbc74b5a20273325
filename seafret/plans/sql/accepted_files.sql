-- The accepted downloads, numbered in the order in which they were fetched.
-- Uses: land_downloads
SELECT row_number() OVER (ORDER BY accepted_id) AS attempt_id, body
FROM land_downloads
JOIN downloads ON downloads.attempt_id = accepted_id
