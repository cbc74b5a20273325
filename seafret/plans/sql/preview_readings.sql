-- The first hundred and the last five readings by station and time.
WITH numbered AS (
    SELECT * EXCLUDE (loaded_at), count(*) OVER () AS n,
           row_number() OVER (ORDER BY station_id, timestamp NULLS FIRST, reading_id) AS number
    FROM readings
)
SELECT 'head' AS section, number::INTEGER AS position, * EXCLUDE (n, number)
FROM numbered
WHERE number <= 100
UNION ALL
SELECT 'tail', (number - greatest(n - 5, 0))::INTEGER, * EXCLUDE (n, number)
FROM numbered
WHERE number > n - 5
