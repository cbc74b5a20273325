-- The same answers as the batch job gives.
-- Uses: score_requests_batch
SELECT * FROM score_requests_batch
