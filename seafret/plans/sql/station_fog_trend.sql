-- A least-squares line through each station's monthly frequencies.
-- Uses: monthly_fog_days
SELECT station_id, count(*)::INTEGER AS n_months, avg(fog_frequency) AS mean_frequency,
       if(n_months > 1, regr_slope(fog_frequency, 12 * year(month_start) + month(month_start)),
          NULL) AS slope_per_month,
       list(fog_frequency ORDER BY month_start)[-1] - list(fog_frequency ORDER BY month_start)[-2]
           AS last_change
FROM monthly_fog_days
WHERE n_labelled > 0
GROUP BY station_id
