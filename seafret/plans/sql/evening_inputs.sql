-- The archived evenings that have all 24 features, as an id and a list of features.
SELECT {local_date: local_date, station_id: station_id, label: is_foggy_at_7pm::INTEGER} AS id,
       list_value(UNPACK(COLUMNS(
           * EXCLUDE (local_date, station_id, season, is_foggy_at_7pm, fog_fraction)
       )::DOUBLE)) AS features
FROM evening_archive
WHERE COLUMNS(* EXCLUDE (is_foggy_at_7pm, fog_fraction)) IS NOT NULL
