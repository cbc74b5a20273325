-- The first usable answer among each request's first six attempts.
WITH considered AS (
    SELECT *, row_number() OVER (PARTITION BY station, range_start, range_end
                                 ORDER BY attempt_id) AS attempt
    FROM downloads
    QUALIFY attempt <= 6
), requests AS (
    SELECT station, range_start, range_end, count(*) AS tried,
           min(attempt_id) FILTER (NOT starts_with(body, 'ERROR')) AS accepted_id
    FROM considered
    GROUP BY ALL
)
SELECT r.station, r.range_start, r.range_end,
       r.station || strftime(r.range_start, '_%Y%m%d0000')
                 || strftime(r.range_end, '_%Y%m%d0000.csv') AS file_name,
       accepted_id,
       coalesce(attempt, tried)::INTEGER AS attempts,
       strlen(coalesce(body, '')) AS n_bytes,
       md5(coalesce(body, '')) AS content_md5
FROM requests r
LEFT JOIN considered ON attempt_id = accepted_id
