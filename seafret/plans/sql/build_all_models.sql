-- A summary row for each of the three models.
-- Uses: staging_table, features_table, training_table
WITH all_rows AS (
    SELECT 'staging' AS table_name, station_id, local_date, NULL AS flag FROM staging_table
    UNION ALL SELECT 'features', station_id, local_date, is_foggy FROM features_table
    UNION ALL SELECT 'training', station_id, local_date, is_foggy_at_7pm FROM training_table
)
SELECT table_name, count(station_id) AS n_rows, count(DISTINCT station_id) AS n_stations,
       min(local_date) AS first_date, max(local_date) AS last_date,
       if(table_name = 'staging', NULL, count(*) FILTER (flag)) AS n_foggy,
       if(table_name = 'staging', NULL, count(station_id) - count(flag)) AS n_unknown
FROM unnest(['staging', 'features', 'training']) AS models(table_name)
LEFT JOIN all_rows USING (table_name)
GROUP BY table_name
