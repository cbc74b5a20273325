-- The readings that were loaded before the first build.
SELECT * FROM readings WHERE loaded_at < TIMESTAMPTZ '2024-09-01 03:00:00+00'
