-- Each form that gives a humidity, once for every swept humidity.
SELECT * REPLACE (unnest([50, 60, 70, 80, 90, 100]) AS humidity_percent)
FROM (SELECT * FROM whatif_forms WHERE humidity_percent IS NOT NULL)
