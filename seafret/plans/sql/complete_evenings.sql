-- The archived evenings without any null.
SELECT * FROM evening_archive WHERE COLUMNS(*) IS NOT NULL
