-- Tonight's label against last night's, per station and season.
SELECT station_id, season, count(*) AS n_rows,
       count(*) FILTER (NOT is_foggy_at_7pm AND NOT is_foggy_at_7pm_yesterday) AS tn,
       count(*) FILTER (NOT is_foggy_at_7pm AND is_foggy_at_7pm_yesterday) AS fp,
       count(*) FILTER (is_foggy_at_7pm AND NOT is_foggy_at_7pm_yesterday) AS fn,
       count(*) FILTER (is_foggy_at_7pm AND is_foggy_at_7pm_yesterday) AS tp,
       (tn + tp) / n_rows AS accuracy, greatest(tn + fp, fn + tp) / n_rows AS majority_accuracy,
       tp / nullif(tp + fp, 0) AS fog_after_fog, fn / nullif(fn + tn, 0) AS fog_after_clear
FROM evening_archive
WHERE is_foggy_at_7pm IS NOT NULL AND is_foggy_at_7pm_yesterday IS NOT NULL
GROUP BY station_id, season
