-- All evenings labelled again under each ceiling and foggy share.
-- Uses: flagged_readings, evening_fog_labels
WITH settings AS (
    SELECT ceiling_ft, unnest([50, 70, 90]) AS min_percent
    FROM unnest([500, 1000, 1500, 2000]) AS ceilings(ceiling_ft)
), tried AS (
    SELECT *, unnest([500, 1000, 1500, 2000]) AS ceiling_ft FROM flagged_readings WHERE in_evening
), shares AS (
    SELECT pacific::DATE AS local_date, station_id, ceiling_ft,
           avg(if(lowest_overcast < ceiling_ft + 0.5, 1, verdict_without_overcast::INT)) AS share
    FROM tried
    GROUP BY ALL
)
SELECT ceiling_ft, min_percent, count(share) AS n_labelled,
       count(*) FILTER (share >= min_percent / 100) AS n_foggy,
       count(*) FILTER ((share >= min_percent / 100) IS DISTINCT FROM is_foggy_at_7pm) AS n_changed
FROM settings
LEFT JOIN (shares JOIN evening_fog_labels USING (local_date, station_id)) USING (ceiling_ft)
GROUP BY ceiling_ft, min_percent
